"""The command line: publish a folder of manifests, admit requests, or run a ready-made query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shipseal import schemas, storage
from shipseal.errors import ShipsealError
from shipseal.jobs.gateway import admit
from shipseal.jobs.publisher import publish_exports
from shipseal.jobs.state import GatewayState, PublisherState
from shipseal.jobs.transport import HttpGateway, LedgerGateway
from shipseal.plans import (
    artifacts,
    deliveries,
    gateway,
    ledgers,
    manifest,
    predictions,
    publishing,
    reports,
    steps,
    streams,
)
from shipseal.session import build_session
from shipseal.sources import commits
from shipseal.sources.keys import KeyFiles, read_key_metadata

_QUERY_MODULES = (
    manifest,
    artifacts,
    publishing,
    gateway,
    ledgers,
    deliveries,
    reports,
    streams,
    predictions,
    steps,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``shipseal.plans`` whose only required parameters are ``spark`` and ``folder``."""
    queries = {}
    for module in _QUERY_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and required == ["spark", "folder"]
            ):
                queries[name] = function
    return queries


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.gateway_url:
        gateway_client = HttpGateway(options.gateway_url)
    else:
        trusted_cert = storage.read_bytes(spark, options.trusted_certificate).decode()
        keys = read_key_metadata(spark, options.key_metadata)
        gateway_client = LedgerGateway(
            GatewayState(spark, options.gateway_state), keys, trusted_cert
        )
    state = PublisherState(spark, options.state)
    publish_exports(
        options.manifests,
        state,
        KeyFiles(options.key, options.certificate),
        gateway_client,
        options.split_files,
    )
    print(commits.get_latest_path(spark, state.report_folder))


def _admit(spark: SparkSession, options: argparse.Namespace) -> None:
    requests = (
        spark.read.parquet(options.requests)
        .select("seq", "body")
        .to(schemas.SUBMISSIONS)
    )
    trusted_cert = storage.read_bytes(spark, options.trusted_certificate).decode()
    state = GatewayState(spark, options.state)
    admit(requests, state, trusted_cert)
    print(state.ledger.read().count(), "publications")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shipseal", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    publish_parser = subparsers.add_parser(
        "publish", help="publish the new bundles and print where the report lies"
    )
    publish_parser.add_argument("manifests", help="a CSV file, or a folder of them")
    publish_parser.add_argument(
        "--split-files",
        action="store_true",
        help="share large files out over tasks, by lines",
    )
    publish_parser.add_argument(
        "--state", required=True, help="the publisher's state folder"
    )
    publish_parser.add_argument(
        "--key", required=True, help="PEM private key to sign with"
    )
    publish_parser.add_argument(
        "--certificate", required=True, help="that key's PEM certificate"
    )
    gateway_group = publish_parser.add_mutually_exclusive_group(required=True)
    gateway_group.add_argument("--gateway-url", help="deliver to this remote gateway")
    gateway_group.add_argument(
        "--gateway-state", help="deliver straight to the ledger in this state folder"
    )
    publish_parser.add_argument(
        "--key-metadata", help="with --gateway-state: folder with one JSON file per key"
    )
    publish_parser.add_argument(
        "--trusted-certificate",
        help="with --gateway-state: PEM certificate of the key in force",
    )

    admit_parser = subparsers.add_parser(
        "admit", help="admit a batch of requests to a ledger"
    )
    admit_parser.add_argument(
        "requests", help="Parquet table with the columns seq and body"
    )
    admit_parser.add_argument(
        "--state", required=True, help="the gateway's state folder"
    )
    admit_parser.add_argument(
        "--trusted-certificate",
        required=True,
        help="PEM certificate of the key in force",
    )

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data", help="folder of input tables")
    query_parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing a few",
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:26}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    if getattr(options, "gateway_state", None) and not (
        options.key_metadata and options.trusted_certificate
    ):
        parser.error("--gateway-state needs --key-metadata and --trusted-certificate")
    logging.basicConfig()
    logging.getLogger("shipseal").setLevel(logging.INFO)
    handler = {"publish": _publish, "admit": _admit, "query": _query}[options.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(), options)
    except ShipsealError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
