"""Job parameters shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

# Query-string parameter names that may carry a search keyword, highest priority first.
DEFAULT_SEARCH_PARAMS = ("q", "p", "query", "search", "qs", "text", "keyword")

# Event code that marks a purchase in event_list.
DEFAULT_PURCHASE_EVENT = "1"

# Suffix of the report file name, after the YYYY-MM-DD date.
DEFAULT_REPORT_SUFFIX = "_SearchKeywordPerformance.tab"

# The seven hit-log columns the job reads; any other column is ignored.
REQUIRED_COLUMNS = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "product_list",
    "referrer",
)

# Header of the written report.
REPORT_HEADER = ("Search Engine Domain", "Search Keyword", "Revenue")


@dataclass(frozen=True)
class AttributionConfig:
    """Parameters of the attribution job.

    owned_domain: the shop's own host; referrers whose authority contains it are internal.
    search_params: keyword parameter names in priority order.
    purchase_event: the event code of a purchase.
    report_suffix: file-name suffix of the written report.
    seq_bucket_lines: width, in hit_seq units, of the slices a visitor's line-ordered history
        is cut into, so that one very busy visitor is scanned by many tasks instead of one.
    """

    owned_domain: str = "shop.example"
    search_params: tuple[str, ...] = DEFAULT_SEARCH_PARAMS
    purchase_event: str = DEFAULT_PURCHASE_EVENT
    report_suffix: str = DEFAULT_REPORT_SUFFIX
    seq_bucket_lines: int = 1 << 20

    def __post_init__(self) -> None:
        if not self.owned_domain:
            raise ValueError("owned_domain is required")
        if not self.search_params:
            raise ValueError("search_params must name at least one parameter")
        if self.seq_bucket_lines < 1:
            raise ValueError("seq_bucket_lines must be positive")


DEFAULT_CONFIG = AttributionConfig()
