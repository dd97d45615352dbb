"""The command line: ``python -m recordflow``, or ``spark-submit recordflow/__main__.py``."""

import argparse
import logging
import signal
import time
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow import plans
from recordflow.ingest.cycle import check_targets
from recordflow.ingest.producer import INVALID, Producer
from recordflow.plans.inputs import fallback_lists
from recordflow.schemas import TABLE_SCHEMAS, select_fields
from recordflow.sources.synthetic import DEFAULT_FALLBACK
from recordflow.sources.topics import FolderTopic, KafkaTopic, Topic
from recordflow.sources.web import WebClient
from recordflow.streaming.landing import Landing
from recordflow.workspace import new_temp_path, create_local_df

log = logging.getLogger(__name__)

_RUN_SCHEMA = select_fields(
    TABLE_SCHEMAS["producer_runs"],
    "run_id",
    "url",
    "started_at",
    "duration_s",
    "interval_s",
)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    options.command(SparkSession.builder.appName("recordflow").getOrCreate(), options)


def produce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Poll web services and publish one user per fetch."""
    folder = options.fallback_dir
    lists = fallback_lists(spark, folder) if folder else DEFAULT_FALLBACK
    pace = (datetime.now(timezone.utc), options.duration, options.interval)
    runs = create_local_df(
        spark, [(at, url, *pace) for at, url in enumerate(options.url)], _RUN_SCHEMA
    )
    requests = Producer(lists, options.seed, options.attempts).produce_live(
        runs,
        _build_topic(options),
        options.attempt_log or new_temp_path(spark, "attempts"),
        WebClient(options.attempts, options.retry_pause, options.timeout),
    )
    outcomes = dict(requests.groupBy("outcome").count().collect())
    log.info("requests by outcome: %s", outcomes)
    if INVALID in outcomes:
        raise SystemExit(f"{outcomes[INVALID]} run(s) ended at an invalid record")


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land a topic as newline-delimited JSON."""
    query = _build_landing(options).start(
        _build_topic(options).stream(spark), options.poll_seconds
    )
    _run_until_terminated(query)


def cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the topic and the output, produce, then land."""
    check_targets(spark, _build_topic(options), _build_landing(options))
    produce(spark, options)
    _build_landing(options).drain(_build_topic(options).stream(spark))


def plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made plan over a folder of tables."""
    result = plans.catalog()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run_until_terminated(query: StreamingQuery) -> None:
    """Wait for the query to end, or stop it when the process is asked to."""
    requests = []
    earlier_handler = signal.signal(
        signal.SIGTERM, lambda *details: requests.append(details)
    )
    try:
        while not query.awaitTermination(1):
            if requests:
                query.stop()
    finally:
        signal.signal(signal.SIGTERM, earlier_handler)


def _build_topic(options: argparse.Namespace) -> Topic:
    if options.topic_folder:
        return FolderTopic(options.topic_folder, options.topic)
    layout = options.partitions, options.replicas
    settings = dict(setting.partition("=")[::2] for setting in options.kafka_setting)
    return KafkaTopic(options.brokers, options.topic, *layout, client_settings=settings)


def _build_landing(options: argparse.Namespace) -> Landing:
    prefixes = options.output_prefix, options.checkpoint_prefix
    return Landing(
        options.root,
        *prefixes,
        replay_safe=options.replay_safe,
        topic=options.topic,
        writer=options.writer,
        count_first=options.count_first,
    )


def _build_parser() -> argparse.ArgumentParser:
    topic = argparse.ArgumentParser(add_help=False)
    backend = topic.add_mutually_exclusive_group(required=True)
    backend.add_argument("--brokers", help="Kafka bootstrap servers, as host:port,...")
    backend.add_argument("--topic-folder", help="a folder to use in place of a broker")
    topic.add_argument("--topic", default=KafkaTopic.name)
    topic.add_argument(
        "--partitions", type=int, default=1, help="for a topic that is created"
    )
    topic.add_argument(
        "--replicas", type=int, default=1, help="for a topic that is created"
    )
    topic.add_argument(
        "--kafka-setting", action="append", default=[], metavar="NAME=VALUE"
    )

    polling = argparse.ArgumentParser(add_help=False)
    polling.add_argument(
        "--url", action="append", required=True, help="repeat for several runs"
    )
    polling.add_argument(
        "--duration", type=int, default=120, help="seconds that a run lasts"
    )
    polling.add_argument(
        "--interval", type=int, default=10, help="seconds between fetches"
    )
    polling.add_argument("--attempts", type=int, default=WebClient.max_attempts)
    polling.add_argument("--retry-pause", type=float, default=WebClient.retry_pause_s)
    polling.add_argument("--timeout", type=float, default=WebClient.timeout_s)
    polling.add_argument(
        "--seed", type=int, default=time.time_ns(), help="default: the clock"
    )
    polling.add_argument(
        "--fallback-dir", help="a folder with the three fallback tables"
    )
    polling.add_argument("--attempt-log", help="a new folder for the log of attempts")

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument("--root", required=True, help="for instance s3a://bucket")
    landing.add_argument("--output-prefix", default=Landing.output_prefix)
    landing.add_argument(
        "--checkpoint-prefix", help="default: checkpoints/<output prefix>"
    )
    landing.add_argument(
        "--replay-safe", action="store_true", help="land each batch exactly once"
    )
    landing.add_argument(
        "--writer", default=Landing.writer, help="its name in the write log"
    )
    landing.add_argument(
        "--count-first", action="store_true", help="log counts before writes too"
    )

    parser = argparse.ArgumentParser(prog="recordflow")
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(produce, topic, polling)
    add(land, topic, landing).add_argument(
        "--poll-seconds",
        type=float,
        help="stay up and look for new messages this often",
    )
    add(cycle, topic, polling, landing)
    planning = add(plan)
    names = sorted(plans.catalog())
    planning.add_argument(
        "name", choices=names, metavar="name", help="one of %(choices)s"
    )
    planning.add_argument("data_dir", help="the folder that holds the tables")
    planning.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser
