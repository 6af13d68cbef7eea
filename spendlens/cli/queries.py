"""Commands that query the stored tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from spendlens.cli.options import PAGING_OPTION_NAMES, Command
from spendlens.operators.names import search_names
from spendlens.pages import Drilldown, Explorer, FlagBrowser, Report
from spendlens.plans import catalog
from spendlens.schema import INPUT_SCHEMAS
from spendlens.storage.ledger import read_ledger
from spendlens.storage.table import Table


def _read_name_fixes(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.fixes is None:
        return None
    return spark.read.schema(INPUT_SCHEMAS["name_fixes"]).parquet(args.fixes)


def _run_explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a page of lines, the facet counts or the years."""
    ledger = read_ledger(spark, args.ledger)
    explorer = Explorer(ledger, args.year, args.buyer, args.vendor, args.category)
    if args.show == "page":
        return explorer.page(args.page, args.page_size)
    if args.show == "display":
        return explorer.display(
            args.page, args.page_size, _read_name_fixes(spark, args)
        )
    return (
        explorer.facets(_read_name_fixes(spark, args))
        if args.show == "facets"
        else explorer.years()
    )


def _run_drilldown(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Show the spend breakdown for a buyer, vendor or category."""
    selection = (
        args.parent_dim,
        args.parent_value,
        args.child_dim,
        args.child_value,
        args.year,
    )
    drilldown = Drilldown(read_ledger(spark, args.ledger), *selection)
    if args.export:
        return f"{drilldown.export(args.export).count()} lines in {args.export}"
    if args.show == "records":
        return drilldown.records(args.page, args.page_size)
    return getattr(drilldown, args.show)()


def _run_flags(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Show a page of flags, their trend or their names."""
    flags = Table(spark, args.flags).read()
    browser = FlagBrowser(flags, args.year, args.direction, args.dim, args.dim_value)
    if args.export:
        return f"{browser.export(args.export).count()} flags in {args.export}"
    if args.sort_by:
        return browser.sorted_by(args.sort_by, args.descending)
    if args.show == "page":
        yearly = Table(spark, args.history).read() if args.history else None
        return browser.page(args.page, args.page_size, yearly)
    return getattr(browser, args.show)()


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how spend splits between buyers and categories."""
    ledger = read_ledger(spark, args.ledger)
    report = Report(ledger, args.mode, args.buyer, args.category, args.year)
    if args.show in ("display", "options"):
        return getattr(report, args.show)(_read_name_fixes(spark, args))
    return getattr(report, args.show)()


def _run_search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search names by substring."""
    return search_names(read_ledger(spark, args.ledger), args.text).orderBy(
        "dim", "pos"
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Run a predefined query on a directory of input tables."""
    result = catalog()[args.query](spark, args.data)
    if not args.out:
        return result
    table = Table(spark, args.out)
    table.overwrite(result)
    return f"{table.read().count()} rows in {args.out}"


COMMANDS = {
    "explore": Command(
        _run_explore,
        f"ledger year buyer vendor category fixes {PAGING_OPTION_NAMES}",
        shows="page display facets years",
    ),
    "drilldown": Command(
        _run_drilldown,
        f"ledger parent-dim parent-value child-dim child-value year export {PAGING_OPTION_NAMES}",
        shows="children yearly records selection parents",
    ),
    "flags": Command(
        _run_flags,
        f"flags history year direction dim dim-value sort-by descending export {PAGING_OPTION_NAMES}",
        shows="page trend names",
    ),
    "report": Command(
        _run_report,
        "ledger mode buyer category year fixes rows",
        shows="table display yearly top_series chart options",
    ),
    "search": Command(_run_search, "ledger text rows"),
    "run": Command(_run_query, "query data out rows"),
}
