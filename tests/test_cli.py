"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq

from shipseal import schemas
from shipseal.cli import main
from tests.support import HEADER, make_arrow_table, body


def test_publish_and_admit_share_a_ledger(spark, keyring, tmp_path, capsys):
    manifest_dir = tmp_path / "manifests"
    metadata_dir = tmp_path / "keys"
    requests_path = tmp_path / "requests.parquet"
    manifest_dir.mkdir()
    metadata_dir.mkdir()
    (manifest_dir / "a.csv").write_text(f"{HEADER}\nE1,B,C,1,5,BUILD,,t\n")
    (metadata_dir / "k.json").write_text(
        json.dumps({"key_id": "k", "algorithm": "rsa", "status": "current"})
    )
    trust_args = ["--trusted-certificate", keyring.files("current").certificate]

    def publish(signer):
        key_args = [
            "--key",
            keyring.files(signer).key,
            "--certificate",
            keyring.files(signer).certificate,
        ]
        gateway_args = [
            "--gateway-state",
            f"{tmp_path}/gateway",
            "--key-metadata",
            str(metadata_dir),
            *trust_args,
        ]
        return main(
            [
                "publish",
                str(manifest_dir),
                "--state",
                f"{tmp_path}/publisher",
                *key_args,
                *gateway_args,
            ]
        )

    assert publish("revoked") == 1 and "UNTRUSTED_SIGNATURE" in capsys.readouterr().err
    assert publish("current") == 0
    assert (
        spark.read.text(capsys.readouterr().out.strip()).first().value
        == "BUNDLE B SIGNED KEY=k"
    )

    rows = [
        (seq, None, None, body("d", keyring.sign("d"), token))
        for seq, token in enumerate(["token-B", "new"])
    ]
    pq.write_table(make_arrow_table(rows, schemas.SUBMISSIONS), requests_path)
    assert (
        main(
            ["admit", str(requests_path), "--state", f"{tmp_path}/gateway", *trust_args]
        )
        == 0
    )
    assert capsys.readouterr().out == "2 publications\n"


def test_queries_can_be_listed_and_run(spark, awkward, tmp_path, capsys):
    assert main(["list"]) == 0 and "reconcile_manifest" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "ledger_size",
                str(awkward.folder),
                "--output",
                str(tmp_path / "size"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "size")).first().publications == len(
        awkward.rows("gateway_ledger")
    )
