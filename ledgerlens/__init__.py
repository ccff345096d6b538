"""ledgerlens: ledger and node-assignment analytics for a digital bank, built on Spark.

The package is a set of lazy DataFrame operators:

* ``sources``    - table readers with declared schemas and the load jobs that
                   validate, deduplicate and quarantine raw extracts.
* ``functions``  - column expressions shared by the operators (signed amounts,
                   calendar months, exactly rounded quotients).
* ``operators``  - the analyses: node assignments, ledger activity, balances,
                   allocation policies, interest, calendars and data quality.
* ``plans``      - jobs that bind operators to a data folder and the combined
                   reports that are written as tables.
* ``streaming``  - Structured Streaming versions of the ledger jobs.
"""

__version__ = "0.1.0"
