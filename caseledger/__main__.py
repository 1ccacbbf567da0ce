"""Command line for the publishing jobs, run with ``python -m caseledger`` or ``spark-submit``.

Examples::

    python -m caseledger monthly-billing --root /data/platform --month 2026-11
    python -m caseledger backfill --root /data/platform --months 2026-10 2026-11 2026-12
    python -m caseledger family-link --root /data/platform --productions 1015501:1060000
    spark-submit --py-files caseledger.zip caseledger/__main__.py management-sync --root /data/platform

Outputs go under the folder named by ``spark.checkpoint.dir``; the command prints the
number of rows of the job's main result.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from caseledger import config
from caseledger.operators import families
from caseledger.plans import billing_run, document_jobs, management_run
from caseledger.session import configure
from caseledger.sources import ingest


def _production(text: str) -> tuple[int, int]:
    workspace, production = text.split(":")
    return int(workspace), int(production)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseledger", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("monthly-billing", "backfill", "registry-refresh", "workspace-delete",
                 "workspace-archive", "management-sync", "date-fill", "family-link",
                 "image-replace", "production-build", "production-delivery", "land-audit"):
        job = jobs.add_parser(name)
        job.add_argument("--root", required=True, help="folder holding <table>.parquet")
        job.add_argument("--run-id", default=None, help="name of this run's output folder")
        if name in ("monthly-billing", "workspace-delete", "workspace-archive"):
            job.add_argument("--month", default=config.DEFAULT_MONTH)
        if name in ("monthly-billing", "registry-refresh", "workspace-delete", "workspace-archive"):
            job.add_argument("--after", help="published run to go on with, such as monthly_billing/november")
        if name in ("workspace-delete", "workspace-archive"):
            job.add_argument("--ids", nargs="+", type=int, help="workspaces; by default those that the catalog calls for")
            job.add_argument("--end-date", help="date to stamp; by default the month's last day")
        if name == "backfill":
            job.add_argument("--months", nargs="+", default=list(config.DEFAULT_BACKFILL_MONTHS))
        if name in ("family-link", "image-replace", "production-delivery"):
            job.add_argument("--productions", nargs="+", type=_production, metavar="WORKSPACE:PRODUCTION",
                             help="by default each workspace's latest production")
        if name == "date-fill":
            job.add_argument("--where", help="SQL condition on the documents to fill, such as \"custodian = 'Lee, Ann'\"")
    return parser


def run(spark: SparkSession, args: argparse.Namespace):
    """The job's main result as a DataFrame (its outputs are already published)."""
    root, run_id = args.root, args.run_id
    if args.job == "monthly-billing":
        return billing_run.run_monthly_billing(spark, root, args.month, run_id, args.after)
    if args.job == "backfill":
        return billing_run.billing_backfill(spark, root, args.months, run_id)
    if args.job == "registry-refresh":
        return billing_run.registry_refresh(spark, root, run_id, args.after)
    if args.job in ("workspace-delete", "workspace-archive"):
        job = billing_run.workspace_delete if args.job == "workspace-delete" else billing_run.workspace_archive
        ids = args.ids and spark.createDataFrame([(i,) for i in args.ids], "workspace_id bigint")
        return job(spark, root, ids, args.month, args.end_date, run_id, args.after)
    if args.job == "management-sync":
        return management_run.run_management_sync(spark, root, run_id)
    if args.job == "date-fill":
        return document_jobs.document_date_fill(spark, root, F.expr(args.where) if args.where else None, run_id)
    if args.job == "production-build":
        return document_jobs.production_build(spark, root, run_id)
    if args.job in ("family-link", "image-replace", "production-delivery"):
        job = {"family-link": document_jobs.production_family_link, "image-replace": document_jobs.production_image_replace,
               "production-delivery": document_jobs.production_delivery}[args.job]
        targets = families.chosen_productions(spark, args.productions) if args.productions else None
        return job(spark, root, targets, run_id)
    return ingest.tenant_ingest_job(spark, root)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"caseledger-{args.job}")).getOrCreate()
    rows = run(spark, args).count()
    print(f"{args.job}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
