"""Read and write signing key files and key metadata."""

import subprocess
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from shipseal import schemas, storage
from shipseal.errors import SigningKeyError
from shipseal.scratch import new_scratch_path
from shipseal.sources import commits


class KeyFiles(NamedTuple):
    """Paths to a PEM private key and its certificate."""

    key: str
    certificate: str

    def read_certificate(self, spark: SparkSession) -> str:
        return storage.read_bytes(spark, self.certificate).decode()

    def read_key(self, spark: SparkSession) -> bytes:
        return storage.read_bytes(spark, self.key)


def generate_temp_key_files(spark: SparkSession) -> KeyFiles:
    """Generate an RSA-2048 key and self-signed certificate in scratch space for dry runs. Requires ``openssl``."""
    command = "openssl req -x509 -newkey rsa:2048 -sha256 -noenc -days 1 -subj /CN=rehearsal -keyout -"
    output = subprocess.run(command.split(), check=True, capture_output=True).stdout
    key, cert_header, cert_body = output.partition(b"-----BEGIN CERTIFICATE-----")
    folder = new_scratch_path(spark, "keys")
    key_files = KeyFiles(f"{folder}/key.pem", f"{folder}/certificate.pem")
    storage.make_private_folder(spark, folder)
    storage.write_bytes(spark, key_files.key, key)
    storage.write_bytes(spark, key_files.certificate, cert_header + cert_body)
    return key_files


def write_key_metadata(keys: DataFrame, folder: str) -> str:
    """Write one JSON file per key as a new snapshot of ``folder`` and return the output path."""
    with commits.new_commit(keys.sparkSession, folder) as path:
        keys.select(*schemas.KEY_METADATA.names).orderBy("key_id").write.option(
            "maxRecordsPerFile", 1
        ).json(path)
    return path


def read_key_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON files, one per key. Fail on a malformed or empty file, as it might be the current key."""
    keys = spark.read.json(
        folder,
        schemas.KEY_METADATA,
        multiLine=True,
        mode="FAILFAST",
        allowSingleQuotes=False,
    )
    parsed_file_count = keys.select(count_distinct("_metadata.file_path")).first()[0]
    if parsed_file_count != len(keys.inputFiles()):
        raise SigningKeyError(f"A file in {folder} describes no key")
    return keys
