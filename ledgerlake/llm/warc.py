"""Derived records of a web archive: metadata and plain text for every response record.

Each response gives a ``metadata`` record (source headers, title and links, as
WARC fields) and, for HTML and plain text, a ``conversion`` record with the page's
text. Both name the response in ``refers_to`` and carry its payload digest, so every
derivative can be traced and checked. Record ids are computed from the response's
id and the record type: a repeated run gives the same records.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import text_slices

RESPONSE = "record_id string, target_uri string, date string, block binary"
FIELDS = ("warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "source_digest", "block_digest", "block")

# Every alternative also ends with the page, so broken markup is read once, not once per opening bracket.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)"
    r"|</?([a-zA-Z][a-zA-Z0-9]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*(?:>|\Z)", re.I), re.compile("</title", re.I)
_ANCHOR = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<a(?=\s)([^>]*)", re.S | re.I)
_HREF = re.compile(r"\shref\s*=\s*", re.I)
_VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)")
# Encodings of web pages; any other name a page gives is read as UTF-8.
_ENCODINGS = re.compile(
    r"(?:utf-?8|utf-?16(?:[lb]e)?|us-ascii|ascii|latin-?1|iso-?8859-\d+|windows-125\d|cp125\d|koi8-[ru]|gb2312|gbk|gb18030"
    r"|big5|shift[_-]jis|euc-(?:jp|kr)|iso-2022-jp)",
    re.I,
)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_BREAKS = re.compile(r" ?\n[ \n]*")


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line per block element."""
    bare = _MARKUP.sub(lambda m: "" if (m[2] or "").lower() in _INLINE else "\n" if m[2] else "", page)
    return _BREAKS.sub("\n", _BLANKS.sub(" ", html.unescape(bare))).strip()


def page_title(page: str) -> str | None:
    """The text of the page's first title on one line, or None if it has no closed title."""
    start = _TITLE.search(page)
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def page_links(page: str, base: str) -> list[str]:
    """Absolute targets of the page's links, in order, each once; links that are no valid address stay as written."""
    found = {}
    for anchor in _ANCHOR.finditer(page):
        name = _HREF.search(anchor[2] or "")
        value = name and _VALUE.match(page, anchor.start(2) + name.end())
        if not value:
            continue
        target = html.unescape(value[1] or value[2] or value[3] or "").strip()
        try:
            target = urljoin(base, target)
        except ValueError:
            pass
        found[_BLANKS.sub("%20", target.replace("\n", ""))] = None
    return list(found)


def _response(block: bytes) -> tuple[list[str], dict[str, str], bytes]:
    """Header lines, headers by lower-case name, and the payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = [x.strip() for x in head.decode("latin-1").split("\r\n") if x.strip()]
    named = {k.strip().lower(): v.strip() for k, found, v in (x.partition(":") for x in lines[1:]) if found}
    return lines, named, payload


def _page(named: dict[str, str], payload: bytes) -> str | None:
    """The payload as text, or None if it is not text."""
    kind = named.get("content-type", "text/html").lower()
    if not kind.startswith(("text/", "application/xhtml")):
        return None
    if named.get("content-encoding", "").lower() in ("gzip", "x-gzip"):
        try:
            payload = zlib.decompressobj(47).decompress(payload)
        except zlib.error:
            return None
    charset = _CHARSET.search(kind) or _CHARSET.search(payload[:1024].decode("latin-1"))
    known = charset and _ENCODINGS.fullmatch(charset[1])
    try:
        return payload.decode(charset[1] if known else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _derived(record_id: str, uri: str, date: str, block: bytes) -> Iterator[tuple]:
    lines, named, payload = _response(block)
    source = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    page = _page(named, payload)
    is_html = page is not None and not named.get("content-type", "").lower().startswith("text/plain")
    fields = [f"source-header: {x}" for x in lines]
    if is_html:
        title = page_title(page)
        fields += [f"title: {title}"] if title is not None else []
        fields += [f"outlink: {x}" for x in page_links(page, uri)]
    made = [("metadata", "application/warc-fields", "\r\n".join(fields))]
    if page is not None:
        made.append(("conversion", "text/plain", page_text(page) if is_html else page))
    for kind, content, text in made:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"
        text = text.encode("utf-8", "replace").decode()  # a page may name half characters
        digest = f"sha256:{hashlib.sha256(text.encode()).hexdigest()}"
        yield kind, own, record_id, uri, date, content, source, digest, text


def derivatives(responses: DataFrame) -> DataFrame:
    """The metadata and conversion records of response records with the columns of ``RESPONSE``.

    Other columns are ignored. A null block counts as an empty response, other
    nulls as empty text; repeated responses give repeated records.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column="block"):
            ids, uris, dates = ([x or "" for x in batch.column(i).to_pylist()] for i in range(3))
            blocks = [x or b"" for x in batch.column(3).to_pylist()]
            rows = [r for source in zip(ids, uris, dates, blocks, strict=True) for r in _derived(*source)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], list(FIELDS))

    columns = [F.col(c.split()[0]) for c in RESPONSE.split(", ")]
    return responses.select(*columns).mapInArrow(derive, ", ".join(f"{f} string" for f in FIELDS))


def as_warc(records: DataFrame) -> Column:
    """A record in WARC 1.1 form, without the two line ends that close it."""
    headers = [
        ("WARC-Type", "warc_type"),
        ("WARC-Record-ID", "record_id"),
        ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"),
        ("WARC-Date", "date"),
        ("WARC-Payload-Digest-Of-Source", "source_digest"),
        ("WARC-Block-Digest", "block_digest"),
        ("Content-Type", "content_type"),
    ]
    lines = [F.concat(F.lit(f"{name}: "), records[column]) for name, column in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(records["block"]).cast("string"))
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length, F.lit(""), records["block"])


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the records as WARC files, one per partition."""
    records.select(as_warc(records)).write.option("lineSep", "\r\n\r\n").text(path, compression=compression)
