"""SQL fragments shared by the DuckDB statements of the queries."""

# JavaScript whitespace as the body of an RE2 character class.
JS_WS_CLASS = (r"\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}\x{FEFF}")


def fixed4_sql(x: str) -> str:
    """``toFixed(4)`` in DuckDB: exact-value rounding, exact ties pushed away from zero."""
    return (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END || printf('%.4f', abs({x}) + "
            f"CASE WHEN (abs({x}) * 32) % 2 = 1 THEN 1e-6 ELSE 0 END))")


def coordinate_label_sql(lat: str = "latitude", lon: str = "longitude") -> str:
    return f"({fixed4_sql(lat)} || ', ' || {fixed4_sql(lon)})"


def time_label_sql(ts: str = "created_at") -> str:
    return f"strftime(timezone('Europe/Prague', {ts}), '%d. %m. %Y %H:%M')"


def address_sql(prefix: str = "") -> str:
    p = prefix
    return (f"NULLIF(concat_ws(', ', NULLIF({p}name, ''), NULLIF({p}street, ''), "
            f"coalesce(NULLIF({p}city, ''), NULLIF({p}subregion, '')), "
            f"NULLIF({p}region, ''), NULLIF({p}country, '')), '')")


def photo_path_sql(url: str = "photo_url") -> str:
    marker = "/storage/v1/object/public/report-photos/"
    return (f"(CASE WHEN strpos({url}, '{marker}') > 0 THEN NULLIF(substr({url}, "
            f"strpos({url}, '{marker}') + {len(marker)}), '') END)")


def report_key_sql(col: str = "report_id") -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]+') "
            f"THEN regexp_replace({col}, '^0+([0-9])', '\\1') ELSE {col} END)")


def ocr_text_sql(col: str = "ocr_json") -> str:
    return (f"coalesce(CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
            f"AND json_type({col}, '$.ParsedResults') = 'ARRAY' "
            f"AND json_type({col}, '$.ParsedResults[0]') = 'OBJECT' "
            f"THEN json_extract_string({col}, '$.ParsedResults[0].ParsedText') END, '')")


def plate_sql(text: str) -> str:
    cleaned = f"upper(regexp_replace({text}, '[^A-Za-z0-9{JS_WS_CLASS}]', '', 'g'))"
    return (f"NULLIF(regexp_extract({cleaned}, "
            f"'\\b[A-Z0-9]{{2,4}}[{JS_WS_CLASS}]?[A-Z0-9]{{2,5}}\\b', 0), '')")


BOARD_SQL = """
SELECT r.user_id, p.username, p.profile_photo_url, count(*)::BIGINT AS total_reports
FROM reports r JOIN profiles p ON p.user_id = r.user_id
GROUP BY r.user_id, p.username, p.profile_photo_url
"""

FEED_SQL = """
SELECT r.id, r.user_id, r.description, r.photo_url, r.license_plate, r.latitude, r.longitude,
       r.created_at, r.status, p.username, p.profile_photo_url
FROM reports r LEFT JOIN profiles p ON p.user_id = r.user_id
"""

AUTHORIZED = "coalesce(requester_email = 'moderator@reports.example', false)"
