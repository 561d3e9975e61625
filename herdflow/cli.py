"""Run the platform's jobs from the command line."""

import importlib
import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from herdflow import plans
from herdflow.folders import Folder
from herdflow.functions.names import DATA_TOPIC_SUFFIX, REPORT_TOPIC_SUFFIX
from herdflow.jobs.producer import publish_files
from herdflow.jobs.upload_endpoint import UploadEndpoint
from herdflow.operators.reports import UnknownTenant, get_latest_reports
from herdflow.operators.windows import WINDOW_SECONDS
from herdflow.operators.wrangling import Wrangling, strict_wrangling
from herdflow.schemas import DATASETS, TABLE_SCHEMAS
from herdflow.session import build_session
from herdflow.sources.keyed_json import read_profiles
from herdflow.sources.raw_files import read_files
from herdflow.sources.staging import Staging
from herdflow.sources.tables import file_stream_reader
from herdflow.sources.tenant_store import TenantStore
from herdflow.sources.topics import FolderTopics, KafkaTopics, Topics
from herdflow.streaming.message_endpoint import MessageEndpoint
from herdflow.streaming.message_ingest import TopicConsumer
from herdflow.streaming.monitors import RateAlerts, TenantMonitor, WriteLog
from herdflow.streaming.runner import await_queries
from herdflow.streaming.staged_files import StagingManager
from herdflow.streaming.tenant_datasets import TenantDatasets
from herdflow.streaming.window_reports import FullReport, ReportPublisher

OPTIONS = {
    "plan": {"help": "a name that the command 'list' shows"},
    "--tables": {"required": True, "help": "folder that holds the input tables"},
    "--profiles": {
        "required": True,
        "nargs": "+",
        "help": "a Parquet table, or JSON files of upload limits and of message limits",
    },
    "--requests": {"required": True, "help": "folder of requests, in Parquet"},
    "--loaders": {"required": True, "help": "the tenants' loaders, in Parquet"},
    "--files": {"required": True, "help": "a csv or json file, or a folder of them"},
    "--sender": {"required": True, "help": "the tenant that the files belong to"},
    "--folder": {
        "required": True,
        "help": "the job's own folder; use it again to resume",
    },
    "--staging": {"required": True, "help": "folder where files wait to be loaded"},
    "--archive": {"help": "folder that loaded files are moved to"},
    "--store": {"required": True, "help": "folder of the tenants' tables"},
    "--strict": {"action": "store_true", "help": strict_wrangling.__doc__},
    "--dataset": {"required": True, "choices": [dataset.name for dataset in DATASETS]},
    "--write-log": {"help": "folder of the log of stored messages"},
    "writes": {"help": "the folder that 'consume' was given as --write-log"},
    "--topics": {
        "required": True,
        "help": "the data topics: a folder, or kafka://HOST:PORT",
    },
    "--report-topics": {"required": True, "help": "the report topics, likewise"},
    "--topic": {"action": "append", "help": "follow only this topic; may be repeated"},
    "--tenant": {"help": "only this tenant"},
    "--batch": {
        "required": True,
        "help": "a label that sorts after those of earlier runs",
    },
    "--window": {
        "type": int,
        "default": WINDOW_SECONDS,
        "help": "window length in seconds",
    },
    "--every": {"default": "60 seconds", "help": "trigger interval"},
    "--once": {
        "dest": "every",
        "action": "store_const",
        "const": None,
        "help": "process what has arrived, then stop",
    },
    "--output": {
        "help": "new folder for the result in Parquet; else its first rows are shown"
    },
}


def get_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``herdflow.plans``, keyed by name."""
    names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name[0] != "_"
    ]
    modules = [importlib.import_module(f"{plans.__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and name[0] != "_"
    }


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a plan over a folder of tables."""
    return get_plans()[args.plan](spark, args.tables)


def admit_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a batch of upload requests and stage the accepted files."""
    endpoint = UploadEndpoint(
        Folder(spark, args.folder), Staging(Folder(spark, args.staging))
    )
    uploads = spark.read.schema(TABLE_SCHEMAS["uploads"]).parquet(args.requests)
    return endpoint.admit(uploads, _read_profiles(spark, args), args.batch)


def watch_staging(spark: SparkSession, args: Namespace) -> None:
    """Load the files that land in a staging folder."""
    staging = Staging(Folder(spark, args.staging))
    manager = StagingManager(Folder(spark, args.folder), staging, _store(spark, args))
    await_queries(manager.start(_read_profiles(spark, args), args.every, args.archive))


def admit_posts(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming posts and publish the accepted ones."""
    endpoint = MessageEndpoint(Folder(spark, args.folder), _topics(spark, args.topics))
    posts = (
        file_stream_reader(spark)
        .schema(TABLE_SCHEMAS["stream_posts"])
        .parquet(args.requests)
    )
    await_queries(endpoint.start(posts, _read_profiles(spark, args), args.every))


def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish the complete rows of a tenant's sensor files to its data topic."""
    files = read_files(spark, args.files, args.sender)
    publish_files(
        files, _read_profiles(spark, args), _topics(spark, args.topics), args.batch
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Upsert the messages on data topics into their tenants' tables."""
    log = WriteLog(Folder(spark, args.write_log)).add if args.write_log else None
    consumer = TopicConsumer(
        Folder(spark, args.folder), _store(spark, args), write_log=log
    )
    await_queries(
        consumer.start(
            _subscribe_to_topic(spark, args), _read_profiles(spark, args), args.every
        )
    )


def load_datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a batch of uploads, then the data topics, into tenant-defined tables."""
    loaders = spark.read.schema(TABLE_SCHEMAS["tenant_loaders"]).parquet(args.loaders)
    uploads = spark.read.schema(TABLE_SCHEMAS["uploads"]).parquet(args.requests)
    datasets = TenantDatasets(
        Folder(spark, args.folder), loaders, _read_profiles(spark, args)
    )
    await_queries(
        datasets.start(
            uploads, args.batch, _subscribe_to_topic(spark, args), args.every
        )
    )
    return datasets.totals()


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track each tenant's ingestion status and alert on out-of-bounds rates."""
    folder = Folder(spark, args.folder)
    writes = WriteLog(Folder(spark, args.writes)).stream()
    tenant_monitor = TenantMonitor(folder / "tenants")
    rate_alerts = RateAlerts(writes, _read_profiles(spark, args), folder / "rates")
    await_queries(
        tenant_monitor.start(writes, args.every) + rate_alerts.start(args.every)
    )
    return tenant_monitor.status.read()


def show_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current rows of the tenants' tables."""
    (dataset,) = [dataset for dataset in DATASETS if dataset.name == args.dataset]
    return TenantStore(Folder(spark, args.store)).read(dataset, tenant_id=args.tenant)


def report_windows(spark: SparkSession, args: Namespace) -> None:
    """Write the full window report table on every trigger and print its first rows."""
    job = FullReport(Folder(spark, args.folder), console=True)
    messages = _subscribe_to_topic(spark, args)
    await_queries(
        job.start(messages, _read_profiles(spark, args), args.window, args.every)
    )


def publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish updated window reports to their tenants' report topics."""
    topics = _topics(spark, args.report_topics, REPORT_TOPIC_SUFFIX)
    publisher = ReportPublisher(Folder(spark, args.folder), topics)
    await_queries(
        publisher.start(
            _subscribe_to_topic(spark, args), _read_profiles(spark, args), args.every
        )
    )


def show_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the latest version of every published window report."""
    published = _topics(spark, args.report_topics, REPORT_TOPIC_SUFFIX).read()
    return get_latest_reports(published, _read_profiles(spark, args), args.tenant)


_STREAM_OPTIONS = "--profiles --folder --every --once"
COMMANDS = {
    run: "plan --tables --output",
    admit_uploads: "--requests --profiles --staging --folder --batch --output",
    watch_staging: f"--staging --store --strict --archive {_STREAM_OPTIONS}",
    admit_posts: f"--requests --topics {_STREAM_OPTIONS}",
    produce: "--files --sender --profiles --topics --batch",
    consume: f"--topics --topic --store --strict --write-log {_STREAM_OPTIONS}",
    load_datasets: f"--loaders --requests --batch --topics --topic --output {_STREAM_OPTIONS}",
    monitor: f"writes --output {_STREAM_OPTIONS}",
    show_table: "--store --dataset --tenant --output",
    report_windows: f"--topics --topic --window {_STREAM_OPTIONS}",
    publish_reports: f"--topics --topic --report-topics {_STREAM_OPTIONS}",
    show_reports: "--report-topics --profiles --tenant --output",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, plan in get_plans().items():
            print(f"{name:28} {plan.__doc__}")
        return
    if args.command is run and args.plan not in get_plans():
        parser.error(f"there is no plan {args.plan!r}; see the command 'list'")
    try:
        result = args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except UnknownTenant as exc:
        parser.exit(1, f"tenant {exc} has no profile\n")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="herdflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the plans.").set_defaults(command=None)
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _read_profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    if len(args.profiles) == 2:
        return read_profiles(spark, *args.profiles)
    return spark.read.schema(TABLE_SCHEMAS["tenant_profiles"]).parquet(*args.profiles)


def _store(spark: SparkSession, args: Namespace) -> TenantStore:
    wranglers = (
        strict_wrangling(_read_profiles(spark, args)) if args.strict else Wrangling()
    )
    return TenantStore(Folder(spark, args.store), wranglers)


def _topics(
    spark: SparkSession, location: str, suffix: str = DATA_TOPIC_SUFFIX
) -> Topics:
    if location.startswith("kafka://"):
        return KafkaTopics(spark, location.removeprefix("kafka://"), suffix)
    return FolderTopics(Folder(spark, location), in_order=suffix == DATA_TOPIC_SUFFIX)


def _subscribe_to_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    return _topics(spark, args.topics).subscribe(args.topic)
