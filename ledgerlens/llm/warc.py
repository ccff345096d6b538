"""Derive metadata and plain-text conversion records from WARC response records.

Each response gives one ``metadata`` record with the page's title, links, HTTP headers and the
response's own WARC headers, and one ``conversion`` record with its readable text.  Both point to
the response by WARC-Refers-To and carry its target URI, date and payload digest.  Records are whole WARC 1.1
records as text; a WARC file's records end with two line breaks, which Spark's text writer
adds itself.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|head|noscript|template)\b.*?</\1\s*>", re.I | re.S)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
SCHEMA = ("refers_to string, record_id string, warc_type string, target_uri string, content_length long, "
          "block_digest string, payload_digest string, record string")


def digest(data: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data.encode()).digest()).decode()


def readable_text(page: str) -> str:
    """The text a reader sees, a line per block, without scripts, styles and tags."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def page_metadata(page: str, http_headers: str, warc_headers: dict[str, str]) -> str:
    """Named fields, a line each: title, outgoing links in order, and the source's HTTP and WARC headers."""
    title = TITLE.search(page)
    fields = [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    fields += [("outlink", html.unescape(link)) for link in LINK.findall(HIDDEN.sub(" ", page))]
    fields += [("http-header", line) for line in http_headers.split("\r\n") if line]
    fields += [("warc-header", f"{name}: {value}") for name, value in warc_headers.items()]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def record(kind: str, block: str, content_type: str, source: tuple[str, str, str], payload_digest: str) -> tuple:
    """One record: its columns after refers_to, the last of them its text."""
    refers_to, target_uri, date = source
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    length, block_digest = len(block.encode()), digest(block)
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": target_uri,
               "WARC-Date": date, "WARC-Block-Digest": block_digest, "X-Source-Payload-Digest": payload_digest,
               "Content-Type": content_type, "Content-Length": str(length)}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return record_id, kind, target_uri or None, length, block_digest, payload_digest, f"WARC/1.1\r\n{head}\r\n{block}"


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: refers_to, record_id, warc_type, ..., record.

    ``responses`` has record_id, target_uri, date and block, the HTTP headers and the page with
    an empty line between.  It may have warc_headers, a map of the response's other WARC headers;
    its WARC-Payload-Digest is carried over as it is, and only without one is a digest computed.  A null or empty block gives records with empty content; headers
    that are null are left out.  Responses without record_id are left out, since nothing could
    refer to them.  Repeated responses give repeated records with equal ids.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for record_id, target_uri, date, block, carried in batch.fillna("").itertuples(index=False):
                http_headers, _, page = block.partition("\r\n\r\n")
                warc_headers = {name: value for name, value in json.loads(carried or "{}").items() if value}
                source, payload = (record_id, target_uri, date), warc_headers.get("WARC-Payload-Digest") or digest(page)
                rows.append((record_id, *record("metadata", page_metadata(page, http_headers, warc_headers),
                                                "application/warc-fields", source, payload)))
                rows.append((record_id, *record("conversion", readable_text(page), "text/plain; charset=utf-8",
                                                source, payload)))
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in SCHEMA.split(", ")])

    columns = [F.col(c).cast("string").alias(c) for c in ("record_id", "target_uri", "date", "block")]
    columns.append((F.to_json("warc_headers") if "warc_headers" in responses.columns else F.lit("")).alias("warc_headers"))
    return responses.where("record_id IS NOT NULL").select(*columns).mapInPandas(derive, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one for each partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
