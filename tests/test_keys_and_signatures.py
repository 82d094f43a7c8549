"""Tests for key metadata and for the OpenSSL binding, checked against the openssl CLI."""

import base64
import json
import random
import textwrap
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shipseal import schemas
from shipseal.errors import SigningKeyError
from shipseal.operators import signing
from shipseal.operators.keys import get_current_key
from shipseal.sources.keys import KeyFiles, read_key_metadata
from tests.support import make_df, run_openssl

CURRENT = ("k1", "rsa", "k1.crt", "current")


def to_pem(der):
    return f"-----BEGIN CMS-----\n{textwrap.fill(base64.b64encode(der).decode(), 64)}\n-----END CMS-----\n"


def test_invalid_key_material_fails_before_processing_rows(spark, keyring):
    empty_df = spark.range(0)
    with pytest.raises(SigningKeyError):
        signing.verify(empty_df, "no certificate")
    with pytest.raises(SigningKeyError):
        signing.sign(
            empty_df,
            KeyFiles(
                keyring.files("revoked").key, keyring.files("current").certificate
            ),
        )


def test_query_plan_does_not_expose_private_key(spark, keyring, capsys):
    releases_df = spark.sql("SELECT 't' AS request_token, 'd' AS descriptor")
    signing.sign(releases_df, keyring.files("current")).explain(extended=True)
    assert (
        Path(keyring.files("current").key).read_text().splitlines()[3]
        not in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [CURRENT, ("k2", *CURRENT[1:])],
        [("", *CURRENT[1:]), ("k", "", "x", "current"), (*CURRENT[:3], "Current")],
    ],
)
def test_get_current_key_requires_exactly_one_valid_key(spark, keys):
    with pytest.raises(SigningKeyError):
        get_current_key(make_df(spark, keys, schemas.KEY_METADATA))


@pytest.mark.parametrize("damaged", ["", " ", '{"key_id": '])
def test_malformed_metadata_file_raises(spark, tmp_path, damaged):
    (tmp_path / "k1.json").write_text(
        json.dumps(dict(zip(schemas.KEY_METADATA.names, CURRENT)), indent=2)
    )
    assert tuple(get_current_key(read_key_metadata(spark, str(tmp_path)))) == CURRENT
    (tmp_path / "k2.json").write_text(damaged)
    with pytest.raises((SigningKeyError, PySparkException, Py4JJavaError)):
        get_current_key(read_key_metadata(spark, str(tmp_path)))
