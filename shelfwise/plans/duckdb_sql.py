"""DuckDB expressions that restate the library's parsing rules, for reference SQL.

The reference SQL beside each job (constants ending in ``_SQL``) runs in
DuckDB over the same tables, registered as views named after them. It is an
independent statement of each result, used by the tests to check the Spark
jobs. These helpers spell the shared rules (dates, numbers, tokens) the same
way every time.
"""

from __future__ import annotations

# Unicode white space, as an RE2 character class.
WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CHILD_LABELS = "('0', '3', '5', '6', '7+', '8', '9', '10', '12', '13', '14')"


def strip(x: str) -> str:
    """Text without Unicode white space at either end."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def pieces(x: str) -> str:
    """Stripped comma pieces, empty ones kept."""
    return f"list_transform(string_split({x}, ','), lambda t: {strip('t')})"


def tokens(x: str) -> str:
    """Distinct non-empty stripped comma pieces."""
    return f"list_distinct(list_filter({pieces(x)}, lambda t: t <> ''))"


def release(x: str) -> str:
    """A year/month/day release date naming a real day, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') AND NOT starts_with({x}, '0000/') "
        f"THEN try_strptime({x}, '%Y/%m/%d') END"
    )


def invoice_time(x: str) -> str:
    """A month/day/year hour:minute invoice time naming a real moment, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"AND NOT contains({x}, '/0000 ') THEN try_strptime({x}, '%m/%d/%Y %H:%M') END"
    )


def num(x: str) -> str:
    """Text read as a plain decimal number, else NULL."""
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END"


def age(x: str) -> str:
    """The number written by the leading digits of an age label, else NULL."""
    return f"CASE WHEN regexp_matches({x}, '^[0-9]') THEN TRY_CAST(regexp_extract({x}, '^[0-9]+') AS DOUBLE) END"


FLAT = (
    "id, data.appid AS app_id, data.name AS name, data.genre AS genre, data.price AS price, "
    "data.publisher AS publisher, data.type AS type, data.required_age AS required_age, "
    "data.positive AS positive, data.negative AS negative, data.languages AS languages, "
    f"data.discount AS discount, {release('data.release_date')} AS release_date"
)


def json_text(doc: str, path: str) -> str:
    """A JSON text field: strings as they are, numbers as their text, other types NULL."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
        f"WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract({doc}, '{path}') AS VARCHAR) END"
    )


def json_bigint(doc: str, path: str) -> str:
    """A JSON integer field; any other type gives NULL."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END"
    )


FEED_DOCS = """
SELECT feed_offset, received_at, payload,
       CASE WHEN json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
            THEN CAST(payload AS JSON) END AS j
FROM catalog_feed"""
