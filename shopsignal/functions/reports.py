"""Render leaderboards as text reports, one per window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import to_seconds, format_local_time


@dataclass(frozen=True)
class ReportLayout:
    """Report templates: ``header`` formats the window end, ``entry`` the rank, key and count."""

    key: str
    header: str
    entry: str
    footer: str


# These report formats are fixed, including the mix of ASCII and full-width colons.
ITEM_REPORT_LAYOUT = ReportLayout(
    key="item_id",
    header="\n" + "=" * 27 + "\n时间:%s.0\n",
    entry="No%s:商品ID：%s浏览量：%s\n",
    footer="=" * 47,
)
URL_REPORT_LAYOUT = ReportLayout(
    key="url",
    header="\n" + "=" * 41 + "\n时间：%s.0\n",
    entry="No%s:URL=%s流量：%s\n",
    footer="=" * 41 + "\n",
)


def render_reports(
    leaderboard: DataFrame, layout: ReportLayout, zone: str = "UTC"
) -> DataFrame:
    """Aggregate ``(window_end, rank, key, cnt)`` rows into ``(window_end, report)`` rows."""
    entry = F.format_string(layout.entry, "rank", layout.key, "cnt").alias("text")
    entries = F.sort_array(F.collect_list(F.struct("rank", entry)))["text"]
    header = F.format_string(
        layout.header, format_local_time(to_seconds("window_end"), zone)
    )
    report = F.concat(header, F.array_join(entries, ""), F.lit(layout.footer))
    return leaderboard.groupBy("window_end").agg(report.alias("report"))
