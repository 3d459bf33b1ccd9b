"""DuckDB SQL parsers for the line formats, returning typed fields and a rejection ``reason``."""

from string import Template


def _field(position: int) -> str:
    return (
        rf"regexp_replace(fields[{position}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )


def _integer(position: int, data_type: str = "BIGINT") -> str:
    text = _field(position)
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS {data_type}), NULL)"


def _validation_query(
    source: str, separator: str, min_fields: int, parse_error: str, **columns: str
) -> str:
    return f"""
        SELECT * EXCLUDE (fields),
            CASE WHEN line IS NULL OR line = '' THEN 'empty'
                 WHEN len(fields) < {min_fields} THEN 'too_few_fields'
                 WHEN {" OR ".join(f"{name} IS NULL" for name in columns)} THEN '{parse_error}'
            END AS reason
        FROM (
            SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}
            FROM (
                SELECT *, string_split(rtrim(line, '{separator}'), '{separator}') AS fields
                FROM {source}
            )
        )"""


def _behavior_validation_query(source: str) -> str:
    return _validation_query(
        source,
        ",",
        5,
        "bad_number",
        user_id=_integer(1),
        item_id=_integer(2),
        category_id=_integer(3, "INTEGER"),
        behavior=_field(4),
        event_time=_integer(5),
    )


_LOG_TIME = Template("""
    if(regexp_full_match($text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(:[0-9]{1,2}){3}')
           AND NOT contains($text, '/0000:'),
       epoch_ms(try_strptime($text, '%d/%m/%Y:%H:%M:%S')), NULL)""").substitute(
    text=_field(4)
)

CHECKED_BEHAVIOR = _behavior_validation_query("behavior_lines")

# DuckDB replaces an invalid byte with a question mark instead of U+FFFD.
CHECKED_MESSAGES = _behavior_validation_query("""(
    SELECT DISTINCT partition_id, msg_offset,
        coalesce(try(decode(msg_value)), replace(decode(msg_value, 'replace'), '?', chr(65533)))
            AS line
    FROM behavior_topic WHERE topic = 'hotitems')""")

CHECKED_ACCESS = _validation_query(
    "access_lines",
    " ",
    7,
    "bad_date",
    ip=_field(1),
    user_id=_field(2),
    event_time_ms=_LOG_TIME,
    method=_field(6),
    url=_field(7),
)

CHECKED_LOGINS = _validation_query(
    "login_lines",
    ",",
    4,
    "bad_number",
    user_id=_integer(1),
    ip=f"""replace({_field(2)}, '"', '')""",
    event_type=f"""replace({_field(3)}, '"', '')""",
    event_time=_integer(4),
)

CHECKED_ORDERS = _validation_query(
    "order_lines",
    ",",
    3,
    "bad_number",
    order_id=_integer(1),
    event_type=_field(2),
    event_time=_integer(3),
)

PARSED_BEHAVIOR = f"(SELECT * FROM ({CHECKED_BEHAVIOR}) WHERE reason IS NULL)"
PARSED_MESSAGES = f"(SELECT * FROM ({CHECKED_MESSAGES}) WHERE reason IS NULL)"
PARSED_ACCESS = f"(SELECT * FROM ({CHECKED_ACCESS}) WHERE reason IS NULL)"
PARSED_LOGINS = f"(SELECT * FROM ({CHECKED_LOGINS}) WHERE reason IS NULL)"
PARSED_ORDERS = f"(SELECT * FROM ({CHECKED_ORDERS}) WHERE reason IS NULL)"
