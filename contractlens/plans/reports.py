"""The three analysis reports: status, customer and country.

A report is a mapping from output names to DataFrames that share one base
aggregate.  Nothing runs while a report is made: the base and each output are built
when an output is first asked for.  The step order is part of the meaning (for
example, the status report filters by amount before status, and the customer matrix
is cut to the top names only after dropping all-zero rows), so it is fixed here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.operators import customers as cu
from contractlens.operators import geography as geo
from contractlens.operators import reshape, trends
from contractlens.operators import status as st
from contractlens.operators.common import require
from contractlens.operators.filters import drop_zero_groups, filter_min_total
from contractlens.operators.publishing import write_table


class Report(Mapping):
    """Named outputs, each a function of the base.

    With ``persist`` the base (groups, not contracts) is cached, which spares every
    output a rescan of the contracts; ``release`` drops it.
    """

    def __init__(self, base: Callable[[], DataFrame], outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 persist: bool):
        self._make_base, self._outputs, self._persist = base, outputs, persist
        self._base: DataFrame | None = None
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            output = self._outputs[name]
            if self._base is None:
                base = self._make_base()
                self._base = base.persist(StorageLevel.MEMORY_AND_DISK) if self._persist else base
            self._built[name] = output(self._base)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._outputs)

    def __len__(self) -> int:
        return len(self._outputs)

    def write(self, folder: str) -> dict[str, DataFrame]:
        """Write every output as a table of its own below ``folder`` and return the tables."""
        try:
            return {name: write_table(self[name], f"{folder}/{name}") for name in self}
        finally:
            self.release()

    def release(self) -> None:
        if self._base is not None and self._persist:
            self._base.unpersist()
        self._base = None
        self._built.clear()


def release(report: Report) -> None:
    """Drop what a report holds in the cache."""
    report.release()


def status_report(contract: DataFrame, employee: DataFrame,
                  managers: Sequence[str] | DataFrame | None = None,
                  statuses: Sequence[str] | None = None,
                  amounts: tuple | None = None, top_n: int = 15,
                  persist: bool = True) -> Report:
    """Status analysis: records of chosen managers, amount filter, status filter, totals.

    ``managers`` defaults to the 20 most active known managers; ``statuses``
    ``None`` means no status filter; ``amounts`` is an inclusive ``(lo, hi)``
    with ``lo < hi``.  The selected contracts are scanned once into a small
    (manager, status, filter flags) aggregate that every output reads.
    """
    lo, hi = amounts if amounts is not None else (None, None)
    if lo is not None and hi is not None:
        require(lo < hi, f"amount range [{lo}, {hi}] is empty")

    def base() -> DataFrame:
        chosen = managers
        if chosen is None:
            # At most 20 ids: a bounded broadcast into the contract scan.
            chosen = F.broadcast(st.top_managers(contract, employee, 20).select("co_contractmanager"))
        return st.flagged_groups(st.status_records(contract, employee, chosen), lo, hi, statuses)

    def totals(flagged: DataFrame) -> DataFrame:
        return st.named_totals(st.final_groups(flagged), employee)

    def cells(flagged: DataFrame) -> DataFrame:
        return totals(flagged).select("co_contractmanager", "co_status", "total_value")

    return Report(base, {
        "totals": totals,
        "summary": lambda flagged: st.summary_of_groups(st.final_groups(flagged)),
        "funnel": st.funnel_of_groups,
        "matrix": lambda flagged: reshape.status_pivot(cells(flagged)),
        "shares": lambda flagged: st.status_distribution(cells(flagged)),
        "ranking": lambda flagged: st.manager_performance(cells(flagged), top_n),
    }, persist)


def customer_report(contract: DataFrame, customer: DataFrame,
                    customers: Sequence[str] | DataFrame | None = None,
                    years: tuple[int, int] | None = None, minimum=0, top_n: int = 20,
                    as_of=None, year_mode: str = "calendar", persist: bool = True) -> Report:
    """Customer analysis over customer-name x year values.

    Only the matrix is cut to the top names, and it keeps the years of all names;
    every other output reads all of the (minimum-filtered) values.
    """
    if years is not None:
        require(years[0] <= years[1], f"year range {years[0]}..{years[1]} is reversed")

    def base() -> DataFrame:
        cy = cu.customer_year_value(contract, customer, customers, years, as_of, year_mode)
        return filter_min_total(cy, "c_name", "total_contract_value", minimum)

    def matrix(cy: DataFrame) -> DataFrame:
        nonzero = drop_zero_groups(cy, "c_name", "contract_year", "total_contract_value")
        top = cu.top_customers(nonzero, top_n).select("c_name", "contract_year", "total_contract_value")
        return reshape.customer_year_pivot(top, nonzero)

    return Report(base, {
        "values": lambda cy: cy,
        "matrix": matrix,
        "annual": cu.annual_performance,
        "performance": cu.customer_performance,
        "lifecycle": cu.customer_lifecycle,
        "segments": lambda cy: cu.lifecycle_segments(cu.customer_lifecycle(cy)),
        "growth": trends.yearly_growth,
        "trend": lambda cy: trends.trend_summary(trends.yearly_growth(cy)),
        "movers": lambda cy: trends.customer_movers(trends.customer_change(cy), 10),
        "summary": cu.customer_summary,
    }, persist)


def country_report(contract: DataFrame, customer: DataFrame, country: DataFrame,
                   coords: DataFrame, regions: DataFrame,
                   customers: Sequence[str] | DataFrame | None = None,
                   years: tuple[int, int] | None = None, top_n: int = 15,
                   as_of=None, year_mode: str = "calendar", persist: bool = True) -> Report:
    """Country analysis over country x year values; the matrix keeps the years of all countries."""
    if years is not None:
        require(years[0] <= years[1], f"year range {years[0]}..{years[1]} is reversed")

    def matrix(ny: DataFrame) -> DataFrame:
        ranked = geo.top_countries(ny, top_n).select("country_name", "contract_year", "total_contract_value")
        return reshape.country_year_pivot(ranked, ny)

    return Report(lambda: geo.country_year_value(contract, customer, country, customers, years, as_of, year_mode), {
        "values": lambda ny: ny,
        "ranking": lambda ny: geo.top_countries(ny, top_n),
        "matrix": matrix,
        "regions": lambda ny: geo.region_totals(ny, regions),
        "region_years": lambda ny: geo.region_year_value(ny, regions),
        "growth": trends.country_growth,
        "movers": lambda ny: trends.country_movers(trends.country_growth(ny), 15),
        "map": lambda ny: geo.country_geo(geo.country_totals(ny), coords),
        "points": lambda ny: geo.map_points(geo.country_totals(ny), coords),
        "summary": geo.country_summary,
        "ranking_report": lambda ny: trends.growth_ranking(trends.country_growth(ny), 5),
    }, persist)
