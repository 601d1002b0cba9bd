"""DuckDB equivalents of the strict parsers, used in the reference SQL that tests compare reports against."""

TIME_OF_DAY = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def sql_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,18}}') THEN try_cast({expr} AS BIGINT) END"


def sql_number(expr: str, data_type: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,15}}([.][0-9]+)?') THEN try_cast({expr} AS {data_type}) END"


def sql_datetime(expr: str) -> str:
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {TIME_OF_DAY}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"


def sql_utc_timestamp(expr: str) -> str:
    offset_pattern = "[+-]([01][0-9]|2[0-3]):[0-5][0-9]"
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{TIME_OF_DAY}([.][0-9]{{1,6}})?(Z| UTC|{offset_pattern})?)?"
    offset_minutes = f"try_cast({expr}[-6] || '1' AS INT) * (try_cast({expr}[-5:-4] AS INT) * 60 + try_cast({expr}[-2:] AS INT))"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'
        THEN try_cast(regexp_replace({expr}, '(Z| UTC|{offset_pattern})$', '') AS TIMESTAMP)
             - to_minutes(CASE WHEN regexp_matches({expr}, '{offset_pattern}$') THEN {offset_minutes} ELSE 0 END) END"""


def sql_finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def sql_money(expr: str) -> str:
    return f"try_cast({expr}::VARCHAR AS DECIMAL(18,2))"


def sql_json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*[{{]') THEN {expr} END"


def sql_decode_base64_json(expr: str) -> str:
    return sql_json_object(f"try(decode(from_base64({expr})))")
