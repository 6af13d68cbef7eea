"""Entry points for a single request. A filter set to None matches all rows.

A request runs through the same operators as a table of saved views. Its filters are also applied
to the input as literal predicates to enable Parquet predicate pushdown.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from spendlens.jobs.csv_exports import export_anomalies, export_drilldowns
from spendlens.operators import anomaly_views, drilldown, explorer, reports
from spendlens.operators.names import get_distinct_names
from spendlens.operators.scopes import filter_ledger, with_year
from spendlens.schema import NAME_FIELDS
from spendlens.sources.inputs import create_input_row
from spendlens.storage.ledger import conform_ledger
from spendlens.storage.scratch import materialize


def _view(rows: DataFrame, table: str, **choices) -> DataFrame:
    return create_input_row(rows.sparkSession, table, view_id=0, **choices)


def _sort_result(result: DataFrame, *sort_cols: str) -> DataFrame:
    return result.drop("view_id").orderBy(*sort_cols)


def _fixes_or_empty(fixes: DataFrame | None, rows: DataFrame) -> DataFrame:
    return (
        create_input_row(rows.sparkSession, "name_fixes").limit(0)
        if fixes is None
        else fixes
    )


def _validate_choice(name: str, value: str | None, allowed: list[str]) -> None:
    if value is not None and value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")


@dataclass(frozen=True)
class Explorer:
    """Browse ledger lines with optional filters."""

    ledger: DataFrame
    year: int | None = None
    buyer: str | None = None
    vendor: str | None = None
    category: str | None = None

    def page(self, page: int = 1, page_size: int = explorer.PAGE_SIZE) -> DataFrame:
        """Return a page of lines, newest first, with the row count and totals across all pages."""
        lines = filter_ledger(self._year_lines(), **self._names())
        view = _view(lines, "explorer_views", page=page, page_size=page_size)
        return _sort_result(explorer.get_explorer_pages(lines, view), "pos")

    def display(
        self,
        page: int = 1,
        page_size: int = explorer.PAGE_SIZE,
        fixes: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``page`` with corrected names, formatted amounts and extra columns as text."""
        lines = filter_ledger(self._year_lines(), **self._names())
        view = _view(lines, "explorer_views", page=page, page_size=page_size)
        return _sort_result(
            explorer.get_formatted_pages(lines, view, _fixes_or_empty(fixes, lines)),
            "pos",
        )

    def facets(self, fixes: DataFrame | None = None) -> DataFrame:
        """Count lines per buyer, vendor and category. Each facet ignores its own filter."""
        view = _view(self.ledger, "explorer_views", **self._names())
        counts = explorer.compute_facet_counts(
            self._year_lines(), view, _fixes_or_empty(fixes, self.ledger)
        )
        return _sort_result(counts, "facet", "pos")

    def years(self) -> DataFrame:
        """Return the distinct years in the ledger, ignoring all filters."""
        years = with_year(conform_ledger(self.ledger)).select("year")
        return years.dropna().distinct().orderBy("year")

    def _year_lines(self) -> DataFrame:
        return filter_ledger(conform_ledger(self.ledger), self.year)

    def _names(self) -> dict[str, str | None]:
        return {name: getattr(self, name) for name in NAME_FIELDS}


@dataclass(frozen=True)
class Drilldown:
    """Break down the spend of one buyer, vendor or category.

    A parent value with no matching lines falls back to the first value, and a year with no matching
    lines falls back to all years. ``selection`` returns the resolved filters.
    """

    ledger: DataFrame
    parent_dim: str = "buyer"
    parent_value: str | None = None
    child_dim: str | None = None
    child_value: str | None = None
    year: int | None = None

    def __post_init__(self):
        _validate_choice("parent_dim", self.parent_dim, drilldown.PARENT_DIMS)
        allowed_child_dims = [
            dim for dim in drilldown.CHILD_DIMS if dim != self.parent_dim
        ]
        _validate_choice("child_dim", self.child_dim, allowed_child_dims)

    def parents(self) -> DataFrame:
        """Return the first distinct values of ``parent_dim`` as filter options."""
        return get_distinct_names(conform_ledger(self.ledger), self.parent_dim)

    def selection(self) -> DataFrame:
        """Return the filters after resolving them against the ledger."""
        return drilldown.summarize_selections(self._lines, self._view()).drop("view_id")

    def children(self) -> DataFrame:
        """Return the top child values by absolute net spend."""
        return _sort_result(
            drilldown.get_top_children(self._lines, self._view()), "pos"
        )

    def yearly(self) -> DataFrame:
        """Return net spend per year."""
        return _sort_result(
            drilldown.compute_yearly_spend(self._lines, self._view()), "year"
        )

    def records(self, page: int = 1, page_size: int | None = None) -> DataFrame:
        """Return a page of matching lines, newest first."""
        view = self._view(page=page, page_size=page_size)
        return _sort_result(drilldown.get_record_pages(self._lines, view), "pos")

    def export(self, path: str, format_amounts: bool = True) -> DataFrame:
        """Write all matching lines as CSV to a new directory and return the rows read back."""
        return export_drilldowns(self._lines, self._view(), path, format_amounts).drop(
            "view_id"
        )

    @cached_property
    def _lines(self) -> DataFrame:
        ledger = conform_ledger(self.ledger)
        lines = filter_ledger(ledger, **{self.parent_dim: self.parent_value})
        return ledger if lines.isEmpty() else lines

    def _view(self, **pagination) -> DataFrame:
        field_names = ["parent_dim", "parent_value", "child_dim", "child_value", "year"]
        choices = {name: getattr(self, name) for name in field_names}
        return _view(self.ledger, "drilldown_views", **choices, **pagination)


@dataclass(frozen=True)
class FlagBrowser:
    """Browse stored anomaly flags with optional filters on year, direction and one dimension."""

    flags: DataFrame
    year: int | None = None
    direction: str | None = None
    dim: str = "category"
    dim_value: str | None = None

    def __post_init__(self):
        _validate_choice("dim", self.dim, NAME_FIELDS)

    def page(
        self,
        page: int = 1,
        page_size: int | None = None,
        yearly: DataFrame | None = None,
    ) -> DataFrame:
        """Return a page of ranked flags, with series history if the ``yearly`` table is given."""
        view = self._view(page=page, page_size=page_size)
        rows = anomaly_views.with_row_labels(
            anomaly_views.get_ranked_pages(self._named(), view)
        )
        if yearly is not None:
            rows = anomaly_views.with_history(materialize(rows), yearly)
        return _sort_result(rows, "pos")

    def names(self) -> DataFrame:
        """Return the first distinct values of ``dim`` as options, ignoring all filters."""
        return get_distinct_names(self.flags, self.dim)

    def sorted_by(
        self, column: str, descending: bool = False, locale: str = "UNICODE"
    ) -> DataFrame:
        """Return all matching flags sorted by ``column``."""
        _validate_choice("column", column, anomaly_views.SORTABLE_COLUMNS)
        view = self._view(sort_by=column, sort_desc=descending)
        return _sort_result(
            anomaly_views.sort_flags(self._named(), view, locale), "pos"
        )

    def trend(self) -> DataFrame:
        """Return the flag count and total absolute change per year for ``dim_value``."""
        return _sort_result(
            anomaly_views.compute_yearly_trend(self._named(), self._view()), "year"
        )

    def export(self, path: str) -> DataFrame:
        """Write all matching flags as CSV to a new directory and return the rows read back."""
        return _sort_result(export_anomalies(self._named(), self._view(), path), "pos")

    def _named(self) -> DataFrame:
        return filter_ledger(self.flags, **{self.dim: self.dim_value})

    def _view(self, **options) -> DataFrame:
        return _view(
            self.flags,
            "anomaly_views",
            year=self.year,
            direction=self.direction,
            **options,
        )


@dataclass(frozen=True)
class Report:
    """Report a buyer's spend by category, or a category's spend by buyer.

    A buyer or category filter that matches no lines is cleared.
    """

    ledger: DataFrame
    mode: str = "by_buyer"
    buyer: str | None = None
    category: str | None = None
    year: int | None = None

    def __post_init__(self):
        _validate_choice("mode", self.mode, ["by_buyer", "by_category"])

    def options(self, fixes: DataFrame | None = None) -> DataFrame:
        """Return the buyer and category filter options, with totals over the whole ledger."""
        ledger = conform_ledger(self.ledger)
        return reports.compute_option_totals(
            ledger, _fixes_or_empty(fixes, ledger)
        ).orderBy("section", "pos")

    def table(self) -> DataFrame:
        """Return the grand total, followed by the groups in descending order of net spend."""
        return _sort_result(reports.build_report_tables(*self._inputs), "pos")

    def display(self, fixes: DataFrame | None = None) -> DataFrame:
        """Return ``table`` with corrected names and formatted totals."""
        fixes = _fixes_or_empty(fixes, self.ledger)
        return _sort_result(reports.build_display_tables(*self._inputs, fixes), "pos")

    def yearly(self) -> DataFrame:
        """Return spend per year and series."""
        return _sort_result(reports.compute_yearly_series(*self._inputs), "pos")

    def top_series(self) -> DataFrame:
        """Return the top series, with a value for every year."""
        return _sort_result(
            reports.build_top_series_grid(*self._inputs), "series_rank", "year"
        )

    def chart(self) -> DataFrame:
        """Return the years and top series as JSON."""
        return reports.build_chart_json(*self._inputs).drop("view_id")

    @cached_property
    def _inputs(self) -> tuple[DataFrame, DataFrame]:
        """Totals for the current mode's filter, and the view resolved against the whole ledger."""
        ledger = conform_ledger(self.ledger)
        lines_by_mode = {
            "by_buyer": filter_ledger(ledger, buyer=self.buyer),
            "by_category": reports.filter_category(ledger, self.category),
        }
        sample_matches = (
            lines_by_mode["by_buyer"]
            .limit(1)
            .union(lines_by_mode["by_category"].limit(1))
        )
        choices = {
            name: getattr(self, name) for name in ["mode", "buyer", "category", "year"]
        }
        view = _view(ledger, "report_views", **choices)
        lines = (
            ledger if lines_by_mode[self.mode].isEmpty() else lines_by_mode[self.mode]
        )
        return (
            materialize(reports.report_totals(lines)),
            reports.resolve_reports(
                reports.fill_missing_category(sample_matches), view
            ),
        )
