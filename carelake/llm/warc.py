"""Derivatives of web-archive responses: linked metadata and plain-text records.

Each response gives two records in WARC 1.1 form. Both name the response they were made
from, and carry its address, date and digests, so either can be traced and checked
without the pages themselves.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Content that isn't text, and content that isn't shown.
RAW = ("script", "style")
SILENT = ("head", "template", "noscript")
BLOCKS = frozenset("p div h1 h2 h3 h4 h5 h6 li ul ol tr table article section header footer nav blockquote pre title br hr".split())
CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in (*RAW, *SILENT, "title")}
NAME = re.compile(r"/?([a-zA-Z][a-zA-Z0-9]*)")
SPACE = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\s*\n\s*")
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LANGUAGE = re.compile(r"""\slang\s*=\s*["']?([\w-]+)""", re.I)
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
RECORD = """record_id string, refers_to string, warc_type string, target_uri string, warc_date string,
    content_type string, block_digest string, payload_digest string, content string, record binary"""


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


class Page:
    """Visible text, title, language and links of a page, read from start to end once.

    Each search for the end of a comment or element goes on from where the page has been
    read to, and isn't repeated once it failed, so broken pages take linear time as well.
    """

    def __init__(self, page: str) -> None:
        self.title: str | None = None
        self.language: str | None = None
        self.links: dict[str, None] = {}
        self.absent: set[str] = set()  # what doesn't end any more
        pieces, at, shown = [], 0, 0  # nothing before `shown` is visible
        while (start := page.find("<", at)) >= 0:
            if start >= shown:
                pieces.append(page[max(at, shown) : start])
            end = self._end(page, "-->", start + 4) if page.startswith("<!--", start) else -1
            if end >= 0:
                pieces.append(" ")
                at = end
                continue
            known = NAME.match(page, start + 1)
            if not known and page[start + 1 : start + 2] not in ("/", "!", "?"):
                pieces.append("<" if start >= shown else "")
                at = start + 1
                continue
            end = self._end(page, ">", start)
            if end < 0:
                at = start
                break
            name, opened = known[1].lower() if known else "", page[start + 1] != "/"
            at = end
            if opened and name:
                at, hidden = self._element(page, name, page[start:end], end)
                shown = max(shown, hidden)
            if start >= shown or name in RAW:
                pieces.append("\n" if name in BLOCKS else " " if name in CLOSING else "")
        pieces.append(page[max(at, shown) :])
        self.text = LINES.sub("\n", SPACE.sub(" ", html.unescape("".join(pieces)))).strip()

    def _end(self, page: str, mark: str, start: int) -> int:
        """Where the next `mark` ends, or -1."""
        found = -1 if mark in self.absent else page.find(mark, start)
        if found < 0:
            self.absent.add(mark)
            return -1
        return found + len(mark)

    def _close(self, page: str, name: str, start: int) -> re.Match | None:
        """The closing tag of an element that is open at `start`."""
        found = None if name in self.absent else CLOSING[name].search(page, start)
        if not found:
            self.absent.add(name)
        return found

    def _element(self, page: str, name: str, tag: str, end: int) -> tuple[int, int]:
        """Notes what an opening tag says; where to read on, and up to where nothing is visible."""
        if name == "a" and (link := HREF.search(tag)):
            self.links[html.unescape("".join(filter(None, link.groups())))] = None
        elif name == "html" and self.language is None and (language := LANGUAGE.search(tag)):
            self.language = language[1]
        elif name == "title" and self.title is None and (close := self._close(page, name, end)):
            self.title = SPACE.sub(" ", html.unescape(page[end : close.start()])).strip()
        elif name in (*RAW, *SILENT) and (close := self._close(page, name, end)):
            return (close.end() if name in RAW else end), close.end()
        return end, 0


def metadata(page: Page, uri: str, status: int | None, headers: dict[str, str]) -> str:
    """Title, language, links and the response's own headers as JSON."""
    links = dict.fromkeys(_absolute(uri, link) for link in page.links)
    return json.dumps({"status": status, "headers": headers, "title": page.title, "language": page.language, "links": list(links)}, ensure_ascii=False)


def decoded(body: bytes, headers: dict[str, str]) -> str:
    """The text of a body in the character set that its headers name, or else UTF-8."""
    kind = next((v or "" for k, v in headers.items() if k.lower() == "content-type"), "")
    named = CHARSET.search(kind)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):  # no character set that Python knows
        return body.decode("utf-8", "replace")


def _absolute(uri: str, link: str) -> str:
    try:
        return urljoin(uri, link)
    except ValueError:  # no valid address
        return link


def _record(kind: str, content_type: str, content: str, r) -> tuple:
    block = content.encode("utf-8", "replace")
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{r.record_id} {kind}')}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": r.record_id, "WARC-Target-URI": r.target_uri, "WARC-Date": r.warc_date,
        "WARC-Block-Digest": digest(block), "WARC-Refers-To-Payload-Digest": r.payload_digest, "Content-Type": content_type, "Content-Length": len(block),
    }
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}\r\n" for k, v in fields.items() if v is not None)
    record = b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"
    return name, r.record_id, kind, r.target_uri, r.warc_date, content_type, fields["WARC-Block-Digest"], r.payload_digest, content, record


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response: `metadata` and `conversion`.

    `responses` has record_id, target_uri, warc_date, status, headers (a map), body and
    payload_digest; other columns are ignored. `record` holds a complete WARC record:
    written end to end they are a valid file. Ids follow from the response's id, so a
    repeated run gives the same records. Null and empty pages give an empty text and
    metadata without title or links; missing headers are left out. A binary body is read in
    the character set that its headers name. `payload_digest` is the response's as it was
    recorded, or that of the body's bytes where it has none.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(",")]
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                status = None if pd.isna(r.status) else int(r.status)
                headers, body = dict(r.headers or {}), bytes(r.body or b"")
                if r.payload_digest is None:
                    r = r._replace(payload_digest=digest(body))
                page = Page(decoded(body, headers) if r.is_binary else body.decode("utf-8", "replace"))
                rows.append(_record("metadata", "application/json", metadata(page, r.target_uri or "", status, headers), r))
                rows.append(_record("conversion", "text/plain; charset=utf-8", page.text, r))
            yield pd.DataFrame(rows, columns=columns)

    text = [F.col(c).cast("string") for c in ("record_id", "target_uri", "warc_date", "payload_digest")]
    body = [F.col("body").cast("binary"), F.lit(dict(responses.dtypes)["body"] == "binary").alias("is_binary")]
    return responses.select(*text, *body, F.col("status").cast("int"), F.col("headers").cast("map<string,string>")).mapInPandas(convert, RECORD)
