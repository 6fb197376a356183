"""Pure-Python reference reader that parses source files line by line to verify the Spark reader."""

import csv
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date

import pyarrow.parquet as pq

from basketline.functions.fields import MISSING_TOKENS


def _parse_integer(text: str) -> int:
    if (
        not re.fullmatch(r"[+-]?[0-9]+(\.0)?", text)
        or not -(2**63) <= int(text.removesuffix(".0")) < 2**63
    ):
        raise ValueError(text)
    return int(text.removesuffix(".0"))


def _parse_decimal(text: str) -> float:
    if set(text) - set("0123456789+-.eE") or not math.isfinite(float(text)):
        raise ValueError(text)
    return float(text)


def _day(text: str) -> date:
    if date.fromisoformat(text).isoformat() != text:
        raise ValueError(text)
    return date.fromisoformat(text)


QUOTE_PARSERS = {
    "product_id": _parse_integer,
    "category_id": _parse_integer,
    "name": str,
    "price": _parse_decimal,
    "change_date": _day,
}
_SHARED_PARSERS = {
    "category_id": _parse_integer,
    "weight": _parse_decimal,
    "price": _parse_decimal,
}
PRODUCT_PARSERS = {
    **_SHARED_PARSERS,
    "product_id": _parse_integer,
    "name": str,
    "change_count": _parse_integer,
}
CATEGORY_PARSERS = {
    **_SHARED_PARSERS,
    "category": str,
    "hierarchy": _parse_integer,
    "parent": _parse_integer,
}


@dataclass
class ParsedLine:
    number: int
    text: str | None
    defect: str | None = None
    values: dict = field(default_factory=dict)
    unreadable: set = field(default_factory=set)

    def reason(self, check_dates: bool) -> str | None:
        rejection_checks = {
            self.defect: self.defect,
            "bad_id": self.unreadable & {"product_id", "category_id"},
            "bad_price": "price" in self.unreadable,
            "bad_date": check_dates and "change_date" in self.unreadable,
            "no_product": "product_id" not in self.values,
            "no_price": "price" not in self.values,
            "non_positive_price": self.values.get("price", 1) <= 0,
        }
        return next(
            (reason for reason, applies in rejection_checks.items() if applies), None
        )


def read_delivered_files(data_dir: str) -> dict[str, bytes]:
    rows = pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    return dict(sorted((row["file_path"], row["file_bytes"]) for row in rows))


def extract_date_digits(path: str) -> str | None:
    match = re.search(r"/daily_price/daily_prices_([0-9]{8})\.csv\Z", path)
    return match and match[1]


def file_day(path: str) -> date | None:
    try:
        return date.fromisoformat(extract_date_digits(path) or "")
    except ValueError:
        return None


def _parse_fields(text: str) -> list[str]:
    records = list(csv.reader([text + "\n", "swallowed by an open quote"]))
    return records[0] if len(records) == 2 else []


def read_lines(content: bytes, parsers: dict) -> list[ParsedLine] | None:
    """Parse a file's data lines, or return ``None`` if its header is missing a column in ``parsers``."""
    header_line, *data_lines = (
        raw_line.removesuffix(b"\r") for raw_line in content.split(b"\n")
    )
    header = _parse_fields(header_line.decode("gbk", "replace"))
    if not set(parsers) <= set(header):
        return None
    return [
        _read_line(line_number, raw_line, header, parsers)
        for line_number, raw_line in enumerate(data_lines, 2)
        if raw_line
    ]


def _read_line(
    line_number: int, raw_line: bytes, header: list[str], parsers: dict
) -> ParsedLine:
    try:
        line = ParsedLine(line_number, raw_line.decode("gbk"))
    except UnicodeDecodeError:
        return ParsedLine(line_number, None, "encoding")
    if len(_parse_fields(line.text)) != len(header):
        return ParsedLine(line_number, line.text, "field_count")
    for name, text in zip(header, _parse_fields(line.text)):
        if name in parsers and text not in MISSING_TOKENS:
            try:
                line.values[name] = parsers[name](text)
            except ValueError:
                line.unreadable.add(name)
    return line


def iter_daily_lines(files: dict[str, bytes]) -> Iterator[tuple[str, date, ParsedLine]]:
    for path, content in files.items():
        if dt := file_day(path):
            yield from (
                (path, dt, line) for line in read_lines(content, QUOTE_PARSERS) or []
            )


def read_dimension_rows(
    files: dict[str, bytes], file_name: str, parsers: dict
) -> list[dict]:
    lines = (
        line
        for path in files
        if path.endswith(f"/{file_name}")
        for line in read_lines(files[path], parsers) or []
    )
    return [line.values for line in lines if not line.defect and not line.unreadable]
