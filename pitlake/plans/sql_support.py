"""Shared SQL fragments for the DuckDB reference queries.

The reference queries restate what a job returns in plain SQL over the raw
tables; tests run them with DuckDB and compare against the Spark result.
"""

# Text cleaning as in pitlake.functions.text.clean_text.
def clean_text_sql(col: str) -> str:
    s = (f"trim(regexp_replace(strip_accents(upper({col})), '[\\s ]+', ' ', 'g'))")
    return f"(CASE WHEN {s} IN ('', 'NAN') THEN NULL ELSE {s} END)"


def number_text_sql(col: str) -> str:
    s = f"regexp_replace({col}, '[^0-9.,\\-]', '', 'g')"
    return (f"(CASE WHEN length({s}) - length(regexp_replace({s}, '[.,]', '', 'g')) >= 2 THEN NULL "
            f"ELSE replace({s}, ',', '.') END)")


def clean_number_sql(col: str) -> str:
    return f"TRY_CAST({number_text_sql(col)} AS DOUBLE)"


def clean_money_sql(col: str) -> str:
    return f"TRY_CAST({number_text_sql(col)} AS DECIMAL(18,2))"


def clean_int_sql(col: str) -> str:
    return f"TRY_CAST(trunc({clean_number_sql(col)}) AS INTEGER)"


def clean_date_sql(col: str) -> str:
    return f"TRY_CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE)"


def period_sql(col: str = "periodo") -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}0[012]') "
            f"THEN CAST(trim({col}) AS INTEGER) END)")


def period_end_cutoff_sql(p: str = "periodo") -> str:
    return (f"(CASE {p} % 100 WHEN 0 THEN make_date({p} // 100, 4, 15) "
            f"WHEN 1 THEN make_date({p} // 100, 8, 15) ELSE make_date({p} // 100 + 1, 1, 15) END)")


def creation_ts_sql(date_col: str = "creation_date", time_col: str = "creation_time") -> str:
    """Event timestamp from a date and an ``HHmmss`` / ``HH:mm:ss`` text; null when invalid."""
    digits = f"replace({time_col}, ':', '')"
    hh, mm, ss = (f"TRY_CAST(substr({digits}, {i}, 2) AS INTEGER)" for i in (1, 3, 5))
    valid = (f"(regexp_full_match({time_col}, '[0-9]{{6}}') OR regexp_full_match({time_col}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))"
             f" AND {hh} <= 23 AND {mm} <= 59 AND {ss} <= 59")
    return (f"(CASE WHEN {date_col} IS NOT NULL AND {valid} THEN make_timestamp(year({date_col}), "
            f"month({date_col}), day({date_col}), {hh}, {mm}, {ss}) END)")


def latest_events_cte() -> str:
    """CTEs ``v`` (latest version per pk) and ``e`` (with creation_ts and day, time known)."""
    return f"""
v AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY pk ORDER BY last_modified DESC) = 1),
e AS (SELECT *, CAST(creation_ts AS DATE) AS d FROM (SELECT *, {creation_ts_sql()} AS creation_ts FROM v)
      WHERE creation_ts IS NOT NULL)"""


def frame_sql(n: int, a: str = "a", b: str = "b") -> str:
    """Row ``b`` lies in the trailing n-day frame of row ``a``."""
    return (f"({b}.d >= {a}.d - {n - 1} AND ({b}.d < {a}.d OR {b}.creation_ts < {a}.creation_ts "
            f"OR ({b}.creation_ts = {a}.creation_ts AND {b}.pk <= {a}.pk)))")


def frame_join_sql(key_eq: str, span: int = 90) -> str:
    """Pairs (a, b) of the same key with b at or before a within ``span`` days."""
    before = "(b.d < a.d OR b.creation_ts < a.creation_ts OR (b.creation_ts = a.creation_ts AND b.pk <= a.pk))"
    return f"FROM e a JOIN e b ON {key_eq} AND b.d BETWEEN a.d - {span - 1} AND a.d AND {before}"
