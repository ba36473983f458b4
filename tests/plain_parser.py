"""Line-by-line reference parser built on the standard library, used to verify the Spark parsing expressions."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from afterbell.schemas import (
    EVENT_COLUMNS,
    HEADER_FIELDS,
    QUOTE_VALUE_COLUMNS,
    TRADE_VALUE_COLUMNS,
    VALUE_COLUMNS_BY_RECORD_TYPE,
)
from afterbell.sources.parsing import JSON_KEYS


def _require(condition: object) -> None:
    if not condition:
        raise ValueError


def _parse_field(name: str, text: str) -> object:
    _require(isinstance(text, str))
    if name.endswith("_dt"):
        _require(re.fullmatch(r"[0-9-]+", text))
        return datetime.strptime(text, "%Y-%m-%d").date()
    if name.endswith("_tm"):
        _require(re.fullmatch(r"[0-9-]+ [0-9:.]+", text))
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    if name.endswith(("_nb", "_size")):
        _require(re.fullmatch(r"[0-9 +-]+", text) and -(2**31) <= int(text) < 2**31)
        return int(text)
    if name.endswith("_pr"):
        _require(re.fullmatch(r"[0-9 .eE+-]+", text))
        price = Decimal(text).quantize(Decimal("1e-14"), ROUND_HALF_UP)
        _require(abs(price) < 1000)
        return price
    return text


def _parse_csv_fields(line: str) -> dict:
    parts = line.split(",")
    return dict(
        zip(
            [*HEADER_FIELDS, *VALUE_COLUMNS_BY_RECORD_TYPE[parts[2]]],
            parts,
            strict=False,
        )
    )


def _parse_json_fields(line: str) -> dict:
    record = json.loads(
        line, parse_float=str, parse_int=str, parse_constant=lambda _: _require(False)
    )
    _require(isinstance(record, dict))
    return {name: record.get(key) for name, key in JSON_KEYS.items()}


def parse_expected_event(line: str, source_format: str) -> dict:
    """Return the expected event for a 'csv' or 'json' line, or a bad record if the line is malformed."""
    try:
        fields = (
            _parse_csv_fields(line)
            if source_format == "csv"
            else _parse_json_fields(line)
        )
        record_type = str(fields["rec_type"])
        values = {
            name: _parse_field(name, fields[name])
            for name in (*HEADER_FIELDS, *VALUE_COLUMNS_BY_RECORD_TYPE[record_type])
        }
    except (ValueError, LookupError, ArithmeticError):
        return dict.fromkeys(EVENT_COLUMNS) | {"partition": "B", "bad_rec": line}
    return (
        dict.fromkeys([*TRADE_VALUE_COLUMNS, *QUOTE_VALUE_COLUMNS], 0)
        | values
        | {"partition": record_type, "bad_rec": ""}
    )
