"""Plain-SQL pieces shared by the SQL statements of the jobs.

The statements say in SQL what a job returns, over tables named like its
inputs, so that an independent engine can check the Spark plans. The pieces
here are the ones several statements share: the blank test, the app
dictionary, the device-id list, coordinates, the geohash cell and the tags.
"""

from __future__ import annotations

from bidscope.functions.geohash import GEOHASH_ALPHABET
from bidscope.schema import ID_COLUMNS, LOG_FIELDS


def not_blank_sql(c: str) -> str:
    """SQL test that ``c`` has a character other than white space."""
    return rf"coalesce(regexp_matches({c}, '[^\t\n\x0B\f\r\x1C-\x1F\p{{Z}}\x{{85}}]'), false)"


# The app dictionary with one name per id (the listing with the highest line number wins).
APP_DICT_SQL = r"""
  SELECT p[5] AS appid, arg_max(p[2], line_no) AS appname
  FROM (SELECT line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM app_dict_lines)
  WHERE len(p) >= 5 GROUP BY p[5]"""

# A row's present device ids, prefixed, in priority order.
USER_IDS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {not_blank_sql(c)} THEN '{p}: ' || {c} END" for c, p in ID_COLUMNS
) + "], lambda x: x IS NOT NULL)"

HAS_ID_SQL = "(" + " OR ".join(not_blank_sql(c) for c, _ in ID_COLUMNS) + ")"

LON_SQL = "coalesce(try_cast(trim(long) AS DOUBLE), 0)"
LAT_SQL = "coalesce(try_cast(trim(lat) AS DOUBLE), 0)"
IN_BOX_SQL = f"({LON_SQL} BETWEEN 73 AND 135 AND {LAT_SQL} BETWEEN 3 AND 54)"


_SPREAD_MASKS = [(16, 281470681808895), (8, 71777214294589695), (4, 1085102592571150095),
                 (2, 3689348814741910323), (1, 6148914691236517205)]


def _spread_steps(name: str, start: str) -> list[str]:
    steps = [f"{start} AS _{name}0"]
    for i, (shift, mask) in enumerate(_SPREAD_MASKS):
        prev = f"_{name}{i}"
        steps.append(f"(({prev} | ({prev} << {shift})) & {mask}) AS _{name}{i + 1}")
    return steps


def cells_sql(source: str, columns: str) -> str:
    """``columns`` and the 9-character ``geohash`` of the rows of ``source`` inside the box."""
    x = f"least(greatest(CAST(floor(({LON_SQL} + 180) / 360 * 8388608) AS BIGINT), 0), 8388607)"
    y = f"least(greatest(CAST(floor(({LAT_SQL} + 90) / 180 * 4194304) AS BIGINT), 0), 4194303)"
    chars = " || ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST((_code >> {40 - 5 * k}) & 31 AS INTEGER) + 1, 1)" for k in range(9)
    )
    steps = ", ".join(_spread_steps("x", x) + _spread_steps("y", y))
    return (
        f"SELECT {columns}, geohash FROM (SELECT *, {chars} AS geohash FROM ("
        f"SELECT *, (_x5 | (_y5 << 1)) AS _code FROM (SELECT *, {steps} FROM {source} WHERE {IN_BOX_SQL})))"
    )


# Row-local tags (slot, own app name, channel, device, region) as a list.
LOCAL_TAGS_SQL = (
    "list_filter(["
    "CASE WHEN adspacetype > 0 THEN 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END || adspacetype END, "
    f"CASE WHEN {not_blank_sql('adspacetypename')} THEN 'LN' || adspacetypename END, "
    f"CASE WHEN {not_blank_sql('appname')} THEN 'APP' || appname END, "
    "'CN' || adplatformproviderid, "
    "CASE client WHEN 1 THEN 'Andiord D00010001' WHEN 2 THEN 'Ios D00010002' WHEN 3 THEN 'wp D00010003' "
    "ELSE '其他 D00010004' END, "
    "CASE networkmannerid WHEN 1 THEN 'WIFI D00020001' WHEN 2 THEN '4G D00020002' WHEN 3 THEN '3G D00020003' "
    "WHEN 4 THEN '2G D00020004' ELSE '其他 D00020005' END, "
    "CASE ispid WHEN 1 THEN '移动 D00030001' WHEN 2 THEN '联通 D00030002' WHEN 3 THEN '电信 D00030003' "
    "ELSE '其他' END, "
    f"CASE WHEN {not_blank_sql('rtbprovince')} THEN 'ZP' || rtbprovince END, "
    f"CASE WHEN {not_blank_sql('rtbcity')} THEN 'ZC' || rtbcity END"
    "], lambda x: x IS NOT NULL)"
)


def tag_rows_sql(source: str, key: str) -> str:
    """All tags of the rows of ``source`` as (``key``, tag), one row per occurrence."""
    return f"""
      SELECT {key}, unnest({LOCAL_TAGS_SQL}) AS tag FROM {source}
      UNION ALL
      SELECT s.{key}, 'APP' || d.appname FROM {source} s JOIN ({APP_DICT_SQL}) d ON s.appid = d.appid
      WHERE NOT {not_blank_sql('s.appname')} AND {not_blank_sql('d.appname')}
      UNION ALL
      SELECT {key}, kw FROM (SELECT {key}, unnest(string_split(keywords, '|')) AS kw FROM {source})
      WHERE length(kw) BETWEEN 3 AND 8 AND kw NOT IN (SELECT word FROM stop_words)
      UNION ALL
      SELECT {key}, area FROM (
        SELECT c.{key}, unnest(g.areas) AS area
        FROM ({cells_sql(source, key)}) c
        JOIN geo_cache g ON c.geohash = g.geohash) WHERE area IS NOT NULL"""


_READ_INT_SQL = "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN try_cast({f} AS INTEGER) END"
_DOUBLE_GRAMMAR = r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)"
_READ_DOUBLE_SQL = (
    "CASE WHEN regexp_full_match({t}, '" + _DOUBLE_GRAMMAR + "') "
    "THEN try_cast(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END"
)


def read_sql(field: str, kind: str) -> str:
    """The number in a raw field of an int ("i") or double ("d") column, or NULL."""
    trimmed = f"regexp_replace({field}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return _READ_INT_SQL.format(f=field) if kind == "i" else _READ_DOUBLE_SQL.format(t=trimmed)


def unread_sql(field: str, kind: str) -> str:
    """SQL test that a number column cannot read a raw field."""
    return "false" if kind == "s" else f"({read_sql(field, kind)}) IS NULL"


def typed_log_sql(lines: str) -> str:
    """The 85 typed log columns of the raw lines in column ``value`` of ``lines`` (lines with >= 85 fields)."""
    cols = []
    for pos, (name, kind) in enumerate(LOG_FIELDS):
        f = f"f[{pos + 1}]"
        if kind == "s":
            cols.append(f'{f} AS "{name}"')
        else:
            cols.append(f'coalesce({read_sql(f, kind)}, 0) AS "{name}"')
    return (f"SELECT {', '.join(cols)} FROM (SELECT string_split(value, ',') AS f FROM ({lines})) "
            "WHERE len(f) >= 85")
