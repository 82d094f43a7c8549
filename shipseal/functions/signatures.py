"""Arrow UDFs for signing and signature verification.

The UDFs are marked nondeterministic only to stop Catalyst from inlining them into filters and evaluating them twice.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from shipseal import schemas
from shipseal.functions import openssl

# A signature is about 20 times the size of a descriptor, so output is yielded in smaller batches.
_SIGNING_BATCH_SIZE = 500


def sign_payload(payload: Column, key_pem: bytes, certificate_pem: str) -> Column:
    """Return a detached PEM signature per payload. The key is sent in the task closure, never in a column or plan."""

    @arrow_udf(schemas.STRING)
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        signer = openssl.Signer(key_pem, certificate_pem)
        for payloads in batches:
            for start in range(0, len(payloads), _SIGNING_BATCH_SIZE):
                texts = payloads.slice(start, _SIGNING_BATCH_SIZE).to_pylist()
                yield pa.array([signer.sign(text) for text in texts], pa.string())

    return sign.asNondeterministic()(payload)


def signature_verification_error(
    payload: Column, signature: Column, certificate: Column | str
) -> Column:
    """Verify each signature against the certificate and return the error message, or null only if it is trusted.

    ``certificate`` is either one PEM string for all rows or a column of PEM strings. Null inputs short-circuit to
    "not verified", so callers pass null for rows that do not need verification.
    """
    shared_cert = certificate if isinstance(certificate, str) else None

    @arrow_udf(schemas.STRING)
    def verify(*columns: pa.Array) -> pa.Array:
        get_verifier = cache(openssl.Verifier)

        @cache
        def get_error(
            text: str | None,
            signature_pem: str | None,
            certificate_pem: str | None = shared_cert,
        ) -> str | None:
            if None in (text, signature_pem, certificate_pem):
                return "not verified"
            return get_verifier(certificate_pem).fault(text, signature_pem)

        return pa.array(
            map(get_error, *(column.to_pylist() for column in columns)), pa.string()
        )

    return verify.asNondeterministic()(
        payload, signature, *([certificate] if shared_cert is None else [])
    )


def extract_signer_info(signature: Column) -> Column:
    """Extract the first signer's certificate ``name`` and signing ``epoch`` as a struct, or null if unparseable."""

    @arrow_udf(schemas.columns(name=schemas.STRING, epoch=schemas.LONG))
    def read_signer(signatures: pa.Array) -> pa.Array:
        signers = [
            openssl.first_signer(pem) if pem else None for pem in signatures.to_pylist()
        ]
        return pa.array(signers, pa.struct({"name": pa.string(), "epoch": pa.int64()}))

    return read_signer.asNondeterministic()(signature)


def certificate_names(certificate: Column) -> Column:
    """Return the array of names that ``extract_signer_info`` may use to identify a certificate."""

    @arrow_udf(ArrayType(schemas.STRING))
    def read_names(certificates: pa.Array) -> pa.Array:
        names = [
            openssl.certificate_names(pem or "") for pem in certificates.to_pylist()
        ]
        return pa.array(names, pa.list_(pa.string()))

    return read_names.asNondeterministic()(certificate)
