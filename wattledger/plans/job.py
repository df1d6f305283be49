"""Configuration for the daily job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from wattledger.functions.measures import CycleFactors
from wattledger.pages.candidates import PAGE_KINDS
from wattledger.quality.gate import MIN_CATALOG_ROWS
from wattledger.settings import CYCLE_FACTORS
from wattledger.sources.deliveries import Source
from wattledger.sources.landing import LandingZone
from wattledger.warehouse.store import Warehouse

# A run with a low page limit is treated as a trial and may have a smaller catalog.
MIN_TRIAL_CATALOG_ROWS = 10


@dataclass(frozen=True)
class Options:
    """Runtime options for the daily job.

    full_reload: ignore the cursor, rewrite unchanged files and refetch cached pages.
    skip_details: skip all model detail pages.
    details_max: maximum number of cars per day to read pages for; 0 means unlimited.
    page_kinds: vehicle kinds to read pages for.
    init_schema: create any missing warehouse objects before loading.
    repair: quarantine invalid lines and pages, then validate the rest.
    cycle_factors: factors that convert each test cycle's range to a WLTP estimate.
    """

    full_reload: bool = False
    skip_details: bool = False
    details_max: int = 0
    page_kinds: Sequence[str] = PAGE_KINDS
    init_schema: bool = False
    repair: bool = False
    cycle_factors: CycleFactors = field(default_factory=CYCLE_FACTORS.copy)

    @property
    def min_catalog_rows(self) -> int:
        """The minimum catalog row count for a day to pass the quality gate."""
        is_trial = 0 < self.details_max < MIN_CATALOG_ROWS
        return MIN_TRIAL_CATALOG_ROWS if is_trial else MIN_CATALOG_ROWS


@dataclass(frozen=True)
class Job:
    """The daily job's warehouse, source, landing zone and options.

    `on_progress` is called with a stage's name and status: started, staged or written. If the
    callback raises, that stage attempt fails.
    """

    warehouse: Warehouse
    source: Source
    zone: LandingZone
    options: Options = Options()
    on_progress: Callable[[str, str], None] = lambda stage, status: None
