"""Computing and storing the result sets behind all dashboard pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import split

from dealmill.functions.columns import named
from dealmill.plans.journal import Journal
from dealmill.reports import adoption, forecast, marketing, outcomes, overview
from dealmill.sources.audit import table_sizes
from dealmill.sources.plain_store import PlainStore
from dealmill.sources.store import Release, TableStore

_DEAL_SOURCES = ("fct_opportunities",)
_REP_SOURCES = ("dim_reps",)
_FUNNEL_SOURCES = ("fct_funnel",)
_USAGE_SOURCES = ("fct_product_usage",)

# The reports on each page, with the extracts that each takes.
PAGES = {
    "overview": {
        overview.deal_summary: _DEAL_SOURCES,
        overview.stage_distribution: _DEAL_SOURCES,
        overview.monthly_deals: _DEAL_SOURCES,
        overview.segment_deals: _DEAL_SOURCES,
        overview.region_deals: _DEAL_SOURCES,
    },
    "deals": {
        outcomes.win_loss: _DEAL_SOURCES,
        outcomes.win_rate_segment: _DEAL_SOURCES,
        outcomes.loss_reasons: _DEAL_SOURCES,
        outcomes.competitor_analysis: _DEAL_SOURCES,
        outcomes.call_insights: _DEAL_SOURCES,
        outcomes.stage_conversion: ("stg_stage_history", "stg_opportunities"),
        outcomes.filtered_deals: _DEAL_SOURCES,
    },
    "forecast": {
        forecast.forecast_summary: _DEAL_SOURCES,
        forecast.weighted_forecast: _DEAL_SOURCES,
        forecast.quarterly_trends: _DEAL_SOURCES,
        forecast.rep_performance: _REP_SOURCES,
        forecast.rep_commit: _REP_SOURCES,
        forecast.source_win_rate: _DEAL_SOURCES,
        forecast.velocity_by_segment: _DEAL_SOURCES,
    },
    "funnel": {
        marketing.funnel_summary: _FUNNEL_SOURCES,
        marketing.conversion_rates: _FUNNEL_SOURCES,
        marketing.source_performance: _FUNNEL_SOURCES,
        marketing.channel_roi: _FUNNEL_SOURCES,
        marketing.monthly_leads: _FUNNEL_SOURCES,
        marketing.engagement_vs_conversion: _FUNNEL_SOURCES,
        marketing.campaign_type_perf: _FUNNEL_SOURCES,
    },
    "adoption": {
        adoption.usage_overview: _USAGE_SOURCES,
        adoption.monthly_usage: _USAGE_SOURCES,
        adoption.segment_usage: _USAGE_SOURCES,
        adoption.feature_adoption: _USAGE_SOURCES,
        adoption.engagement_tiers: _USAGE_SOURCES,
        adoption.usage_vs_arr: _USAGE_SOURCES,
        adoption.top_accounts: _USAGE_SOURCES,
    },
}


def store_reports(
    extracts: PlainStore, results: TableStore, segment: str = "%"
) -> Release:
    """Store every report as ``<page>.<report>``, all from one set of extracts.

    If any report fails, the previous build stays in place.

    Args:
        segment: The pattern that chooses the account segments of the deal list.
    """
    release = extracts.published()
    tables = dict(release)
    reports = {
        f"{page}.{report.__name__}": (report, names)
        for page in PAGES
        for report, names in PAGES[page].items()
    }

    def compute(name: str) -> DataFrame:
        report, inputs = reports[name]
        settings = {"segment": segment} if report is outcomes.filtered_deals else {}
        return report(*(tables[table] for table in inputs), **settings)

    written = Journal().write_tables("dashboards", results, reports, compute)
    return results.publish(written, {**release.notes, "segment": segment})


def describe_stored_reports(results: TableStore) -> DataFrame:
    """The page, name and size of every stored report."""
    name = split("table_name", r"\.")
    return table_sizes(results.published()).select(
        *named(page=name[0], report=name[1]), "row_count", "column_count"
    )
