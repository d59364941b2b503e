"""Write-audit-publish: publish a star schema only after it passes its data tests."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quaywatch import schemas
from quaywatch.operators import screening
from quaywatch.operators.relational import create_literal_df, union_all
from quaywatch.operators.validation import is_valid, quarantined_rows
from quaywatch.plans import star
from quaywatch.schemas import BOOLEAN, LONG, TEXT
from quaywatch.session import run_concurrently
from quaywatch.sources.inputs import read_input
from quaywatch.sources.tables import empty
from quaywatch.sources.warehouse import MART_SCHEMAS, Warehouse

RELEASE_RESULTS = schemas.build_schema(
    build_name=TEXT,
    folder=TEXT,
    failed_tests=LONG,
    failed_test_names=TEXT,
    published=BOOLEAN,
)


class Releases:
    """Manages star schema builds, each in its own directory, and tracks which one is published.

    Publishing is a single commit that points to a completed build directory. All seven marts
    therefore switch atomically, and a failed or interrupted build does not affect readers.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.verdicts = warehouse.upsert_table(
            "releases/verdicts", RELEASE_RESULTS, "folder"
        )

    def published_marts(self) -> dict[str, DataFrame]:
        """Return the marts of the latest passing build, or empty DataFrames if there is none."""
        build_dir = self._published_folder()
        if build_dir is None:
            return {
                name: empty(self.spark, schema) for name, schema in MART_SCHEMAS.items()
            }
        return {
            name: mart.read() for name, mart in self._build(build_dir).marts.items()
        }

    def offer(
        self,
        build_name: str,
        shipments: DataFrame,
        inventory: DataFrame,
        status_events: DataFrame,
    ) -> DataFrame:
        """Build and test the marts, record the result, and publish them if all tests pass.

        Returns one row per mart with the result, its row count in this build (`built_rows`) and
        its currently published row count (`visible_rows`).
        """
        build_dir = f"releases/builds/{uuid4().hex}"
        build = self._build(build_dir)
        views = star.register_staging_views(shipments, inventory, status_events)
        star.write_marts(build, views)
        failed_tests = star.failed_test_names(
            star.run_star_tests(build, views, strict=False)
        )
        release_result = create_literal_df(
            self.spark,
            [
                (
                    build_name,
                    build_dir,
                    len(failed_tests),
                    ", ".join(failed_tests),
                    not failed_tests,
                )
            ],
            RELEASE_RESULTS,
        )
        self.verdicts.upsert(
            release_result,
            published=self._published_folder() if failed_tests else build_dir,
        )

        published_marts = self.published_marts()
        return union_all(
            release_result.select(
                "build_name",
                lit(model).alias("model"),
                "failed_tests",
                "published",
                mart.read().agg(count("*")).scalar().alias("built_rows"),
                published_marts[model].agg(count("*")).scalar().alias("visible_rows"),
            )
            for model, mart in build.marts.items()
        )

    def _published_folder(self) -> str | None:
        return self.verdicts.notes().get("published")

    def _build(self, build_dir: str) -> Warehouse:
        return Warehouse(self.spark, self.warehouse.path(build_dir))


def screen_sources(
    warehouse: Warehouse,
    shipments: DataFrame,
    inventory: DataFrame,
    status_events: DataFrame,
) -> list[DataFrame]:
    """Quarantine the rows that would fail a data test, with reasons, and return the valid rows."""

    def quarantine_invalid_rows(source_name: str, tagged_df: DataFrame) -> DataFrame:
        quarantine = warehouse.table(
            f"quarantine/screened_{source_name}", tagged_df.schema
        )
        quarantine.replace(quarantined_rows(tagged_df))
        return tagged_df.filter(is_valid()).drop("reason")

    valid_shipments = quarantine_invalid_rows(
        "shipments", screening.tag_shipments(shipments)
    )
    child_table_tasks = [
        partial(
            quarantine_invalid_rows,
            "stock_counts",
            screening.tag_inventory_snapshots(inventory, valid_shipments),
        ),
        partial(
            quarantine_invalid_rows,
            "scans",
            screening.tag_status_events(status_events, valid_shipments),
        ),
    ]
    return [valid_shipments, *run_concurrently(warehouse.spark, child_table_tasks)]


def publish_tested_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish marts from the screened sources, then from the unscreened ones if they also pass.

    Readers get the most complete star schema that passes its tests. Returns both builds' results.
    """
    warehouse = Warehouse(spark, out_dir)
    releases = Releases(warehouse)
    sources = [read_input(spark, data_dir, name) for name in star.SOURCES]
    screened_results = releases.offer("screened", *screen_sources(warehouse, *sources))
    return screened_results.unionByName(releases.offer("unscreened", *sources))
