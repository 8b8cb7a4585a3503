"""A sequential reference parser that defines the CSV grammar."""

import re

_FIELD_PATTERN = r"""("(?:[^"]|"")*"|[^",\r\n]*)"""


def parse_sequentially(content, header):
    """Yield the line number, error code and fields of each record or rejected line."""
    header_match = re.match(rf"\ufeff?{header}(\r?\n|\Z)", content)
    if not header_match:
        yield 1, "bad_header", None
        return
    record_pattern = re.compile(
        ",".join([_FIELD_PATTERN] * len(header.split(","))) + r"(?:\r?\n|\Z)"
    )
    offset, line_no = header_match.end(), 2
    while offset < len(content):
        consumed = re.compile(r"[^\n]*\n?").match(content, offset)
        if consumed[0] not in ("\n", "\r\n"):
            if match := record_pattern.match(content, offset):
                fields = (
                    raw[1:-1].replace('""', '"') if raw[:1] == '"' else raw
                    for raw in match.groups()
                )
                yield line_no, None, [field or None for field in fields]
                consumed = match
            else:
                yield line_no, "malformed", None
        offset = consumed.end()
        line_no = line_no + consumed[0].count("\n")
