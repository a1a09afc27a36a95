"""Rules that determine which reviews are new, which runs succeed, and how the cutoff advances."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.collection.runs import previous_runs_window
from shelftalk.sites import per_site


@dataclass(frozen=True)
class CollectionPolicy:
    """Options that control how runs are collected.

    Standard collection stops reading a newest-first page at its first old or undated review, skips a few
    pages, and moves the cutoff to the run date, so reviews posted later that day are lost.

    ``lossless`` reads every page, keeps new reviews regardless of position, and defers reviews posted on the run
    date to the next run. ``allow_rejects`` commits a run despite unusable pages and malformed reviews.
    """

    lossless: bool = False
    allow_rejects: bool = False

    def settle(self, runs: DataFrame, rejects: DataFrame) -> DataFrame:
        """Compute each pending run's ``succeeds`` flag, starting ``cutoff`` and ``next_cutoff``.

        A feed's runs depend on one another only through the cutoff, and failure never depends on the cutoff.
        A single window over the runs can therefore replace sequential processing.
        """
        failures = rejects.filter(
            F.col("fails_run") & F.lit(not self.allow_rejects)
        ).select("run_id", "fails_run")
        runs = runs.join(failures.distinct(), "run_id", "left").withColumn(
            "succeeds", F.col("fails_run").isNull()
        )
        if self.lossless:
            new_cutoff = F.when(F.col("succeeds"), F.date_sub("run_date", 1))
            combine = F.greatest
            previous_cutoff = F.max(new_cutoff)
        else:
            new_cutoff = F.when(F.col("succeeds"), F.col("run_date"))
            combine = F.coalesce
            previous_cutoff = F.last(new_cutoff, ignorenulls=True)
        return (
            runs.withColumn(
                "cutoff",
                combine(previous_cutoff.over(previous_runs_window()), "cutoff"),
            )
            .withColumn("next_cutoff", combine(new_cutoff, "cutoff"))
            .select(
                "run_id",
                "feed_id",
                "source",
                "run_date",
                "succeeds",
                "cutoff",
                "next_cutoff",
            )
        )

    def reviews_to_read(self) -> Column:
        """Return the number of leading ``reviews`` to read from a page, given its run's ``cutoff``."""
        if self.lossless:
            return F.size("reviews")
        is_old = F.transform(
            "reviews.review_date", lambda day: day.isNull() | (day <= F.col("cutoff"))
        )
        num_leading_new = F.nullifzero(F.array_position(is_old, True)).cast("int") - 1
        return F.coalesce(
            F.when(per_site(lambda site: site.newest_first), num_leading_new),
            F.size("reviews"),
        )

    def is_new(self) -> Column:
        """Return whether ``review_date`` is in the run's date range, given its ``cutoff`` and ``run_date``."""
        is_after_cutoff = F.col("review_date") > F.col("cutoff")
        return (
            is_after_cutoff & (F.col("review_date") < F.col("run_date"))
            if self.lossless
            else is_after_cutoff
        )


STANDARD = CollectionPolicy()
LOSSLESS = CollectionPolicy(lossless=True)
ALLOW_REJECTS = CollectionPolicy(allow_rejects=True)
