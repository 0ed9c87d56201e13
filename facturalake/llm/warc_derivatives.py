"""Metadata and plain-text records derived from WARC response records.

Each response gives one ``metadata`` record (JSON: HTTP status and headers, title, language,
links) and one ``conversion`` record (the page's text). Both name the response in
WARC-Refers-To and repeat its URI, date and payload digest, so they can be joined to it.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|td|th)\b[^>]*>", re.I)
_TAGS = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
_HTML, _LANGUAGE = re.compile(r"<html\b[^>]*>", re.I), re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)
_LINKING = re.compile(r"<(a|img|link|script|iframe|source)\b", re.I)
_TARGET = re.compile(r"""\b(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

RECORD = "response_id string, warc_type string, record_id string, target_uri string, block string, record string"


def without_hidden(page: str) -> str:
    """The page with a space in place of comments and of elements that show no text; those never closed stay.

    The end of each kind is looked for only until there is none left, so that pages of unclosed tags take no longer than others.
    """
    kept, start, at, unclosed = [], 0, 0, set()
    while opened := _HIDDEN.search(page, at):
        kind, at = (opened[2] or "").lower(), opened.end()
        if kind in unclosed:
            continue
        closed = re.compile(rf"</{kind}\s*>" if kind else "-->", re.I).search(page, at)
        if closed:
            kept.append(page[start : opened.start()])
            start = at = closed.end()
        else:
            unclosed.add(kind)
    return " ".join([*kept, page[start:]])


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block."""
    page = without_hidden(page)
    closed = page.rfind(">") + 1  # no tag ends after it
    text = _TAGS.sub("", _BREAKS.sub("\n", page[:closed])) + page[closed:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_links(page: str) -> list[dict]:
    """Tag and address of each link, in page order."""
    links, at, tag_end, target = [], 0, -1, _TARGET.search(page)
    while target and (tag := _LINKING.search(page, at)):
        if target.start() < tag.end():
            target = _TARGET.search(page, tag.end())
        if tag_end < tag.end():
            tag_end = page.find(">", tag.end())
            tag_end = len(page) if tag_end < 0 else tag_end
        if target and target.start() < tag_end:
            links.append({"tag": tag[1].lower(), "url": html.unescape(target[1] or target[2] or target[3] or "")})
            at = target.end()
        else:
            at = tag_end
    return links


def page_facts(page: str) -> dict:
    """Title, declared language and links of an HTML page, in page order."""
    closed = page[: page.rfind(">") + 1]
    title = _TITLE.search(closed)
    title_end = title and _TITLE_END.search(closed, title.end())
    language = next((found for tag in _HTML.finditer(closed) if (found := _LANGUAGE.search(tag[0]))), None)
    return {"title": " ".join(html.unescape(closed[title.end() : title_end.start()]).split()) if title_end else None,
            "language": language[1] if language else None, "links": page_links(page)}


def digest(block: bytes) -> str:
    """The labelled SHA-1 digest that WARC headers carry."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_http(block: bytes) -> tuple[str, list[list[str]], bytes]:
    """Status line, headers and body of a response block; a block without an HTTP head is all body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [[part.strip() for part in line.partition(":")[::2]] for line in lines if ":" in line], body


def body_text(headers: list[list[str]], body: bytes) -> str:
    """The body as text, in the character set that its headers name, else UTF-8."""
    named = next((m[1] for k, v in headers if k.lower() == "content-type" and (m := _CHARSET.search(v))), "utf-8")
    try:
        return body.decode(named, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def warc_record(kind: str, refers_to: str, uri: str, date: str, payload_digest: str, content_type: str, block: str) -> tuple[str, str]:
    """Record id and full text of a derived record, without the two line ends that close it.

    The id follows from the response's and the type, so that a repeated run gives the same records.
    """
    data = block.encode("utf-8", "replace")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": uri, "WARC-Date": date,
            "WARC-Refers-To-Payload-Digest": payload_digest, "WARC-Block-Digest": digest(data), "Content-Type": content_type,
            "Content-Length": str(len(data))}
    return record_id, "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v) + "\r\n" + data.decode()


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses`` (record_id, target_uri, date string, block binary).

    Returns response_id, warc_type, record_id, target_uri, block and ``record``, the whole
    record with its header. A null or empty block gives an empty text and no links. Other nulls
    are left out of the header. Repeated responses give repeated records.
    """

    def derive(batches):
        for batch in batches:
            rows = []
            for source, uri, date, block in batch.itertuples(index=False, name=None):
                status, headers, body = parse_http(block or b"")
                page, payload = body_text(headers, body), digest(body)
                facts = json.dumps({"status": status, "headers": headers, **page_facts(page)}, ensure_ascii=False)
                for kind, content, text in (("metadata", "application/json", facts), ("conversion", "text/plain; charset=utf-8", page_text(page))):
                    text = text.encode("utf-8", "replace").decode()
                    rows.append((source, kind, *warc_record(kind, source or "", uri or "", date or "", payload, content, text), uri, text))
            frame = pd.DataFrame(rows, columns=["response_id", "warc_type", "record_id", "record", "target_uri", "block"])
            yield frame[["response_id", "warc_type", "record_id", "target_uri", "block", "record"]]

    needed = responses.select("record_id", "target_uri", F.col("date").cast("string"), F.col("block").cast("binary"))
    return needed.mapInPandas(derive, RECORD)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write derived records as gzip-compressed WARC files, one for each partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
