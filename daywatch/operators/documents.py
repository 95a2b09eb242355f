"""Printable audit documents: one self-contained HTML page per user, laid out for A4.

Templates are rendered with Spark's built-in string functions. Every value is HTML-escaped, because
names and file names are untrusted input from the users being audited.
"""

from string import Template

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string

from daywatch.functions.sql import literal

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"><title>Audit report: $user_id</title><style>
@page { size: A4; margin: 15mm; @bottom-right { content: "Page " counter(page) " of " counter(pages) } }
body { font: 10pt sans-serif; color: #222; print-color-adjust: exact }
table { width: 100%; border-collapse: collapse }
th, td { border: 1px solid #bbb; padding: 3px 6px; text-align: left; overflow-wrap: anywhere }
th { background: #eee }
.banner { padding: 10px; font-weight: bold; border: 1px solid }
.HIGH { background: #fdd; color: #900 } .MEDIUM { background: #fec; color: #850 } .LOW { background: #dfd; color: #060 }
.sign-off { break-inside: avoid } .sign-off td { height: 12mm; width: 35% }
</style></head><body>
<h1>Audit report: $title_name ($user_id)</h1>
<p>Confidential. Prepared on $prepared_on.</p>
<table>
<tr><th>Account</th><td>$user_id</td><th>Department</th><td>$department</td></tr>
<tr><th>Name</th><td>$name</td><th>Role</th><td>$role</td></tr>
</table>
<h2>Summary</h2>
<p>From $first_date to $last_date this account was active on $active_days day(s). Its daily risk score peaked at
$max_score out of 100 and averaged $avg_score. Days labelled anomalous: $anomalous_days. Days that could not be
scored, for lack of a baseline or a login time: $unscored_days.</p>
<p class="banner $level">$level RISK: $advice</p>
<h2>Peak days</h2>
<table>
<tr><th>Date</th><th>Score</th><th>Level</th><th>Login shift (hours)</th><th>Volume z-score</th>
<th>Files of other departments (%)</th></tr>
$days</table>
<h2>Anomalous sessions</h2>
<table>
<tr><th>Time</th><th>File</th><th>MB</th><th>USB</th><th>Location</th><th>Address</th><th>Application</th></tr>
$sessions</table>
<section class="sign-off"><h2>Sign-off</h2>
<table>
<tr><th>Security officer</th><td></td><th>Title</th><td></td></tr>
<tr><th>Signature</th><td></td><th>Date</th><td></td></tr>
</table>
<p>Decision: &#9744; keep monitoring &#9744; refer to HR &#9744; block the account</p></section>
</body></html>"""

_ADVICE_BY_RISK_LEVEL = {
    "HIGH": "at least one day is far outside the usual behaviour. Investigate now.",
    "MEDIUM": "some days depart from the usual behaviour. Watch this account more closely.",
    "LOW": "no scored day stands out.",
}
_NO_SESSIONS_HTML = '<tr><td colspan="7">No session is labelled anomalous.</td></tr>\n'


def _escape_html(value: str) -> str:
    expr = f"coalesce(string({value}), 'n/a')"
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        expr = f"replace({expr}, '{character}', '{entity}')"
    return expr


def _render_table_rows(array_column: str, *cell_exprs: str) -> str:
    """Build SQL that renders one HTML table row per array element. `cell_exprs` refer to the element as `item`."""
    row_expr = " || '</td><td>' || ".join(map(_escape_html, cell_exprs))
    return f"array_join(transform({array_column}, item -> '<tr><td>' || {row_expr} || '</td></tr>\\n'), '')"


def _render_template(template: str, values: dict[str, str]) -> Column:
    placeholders = {name: f"%{index}$s" for index, name in enumerate(values, start=1)}
    pattern = Template(template.replace("%", "%%")).substitute(placeholders)
    return format_string(pattern, *map(F.expr, values.values()))


def render_documents(reports: DataFrame) -> DataFrame:
    """Render an HTML `document` for each row of `reports.incident_reports`, keeping the user ID and overall level."""
    passthrough_columns = (
        *("user_id", "name", "title_name", "department", "role"),
        *("first_date", "last_date", "active_days", "anomalous_days", "unscored_days"),
    )
    advice_cases = " ".join(
        f"WHEN '{level}' THEN {literal(text)}"
        for level, text in _ADVICE_BY_RISK_LEVEL.items()
    )
    day_rows = _render_table_rows(
        "top_risk_days",
        "item.date",
        "format_number(item.risk_score, 2)",
        "item.risk_level",
        "format_number(item.login_hour_deviation, 2)",
        "format_number(item.data_transfer_zscore, 2)",
        "format_number(item.files_outside_percent, 1)",
    )
    session_rows = _render_table_rows(
        "anomalous_sessions",
        "item.session_time",
        "item.file_shown",
        "format_number(item.data_transferred_mb, 1)",
        "item.usb_shown",
        "item.location_shown",
        "item.ip_address",
        "item.application_shown",
    )
    values = {
        **{name: _escape_html(name) for name in passthrough_columns},
        "prepared_on": "string(current_date())",
        "max_score": "format_number(max_score, 2)",
        "avg_score": "format_number(avg_score, 2)",
        "level": "overall_level",
        "advice": f"CASE overall_level {advice_cases} END",
        "days": day_rows,
        "sessions": f"IF(size(anomalous_sessions) = 0, {literal(_NO_SESSIONS_HTML)}, {session_rows})",
    }
    return reports.select(
        "user_id",
        "overall_level",
        _render_template(_PAGE_TEMPLATE, values).alias("document"),
    )
