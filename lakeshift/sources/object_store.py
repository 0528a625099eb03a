"""Addresses of, and credentials for, datasets kept in blob-storage containers.

A key-protected container is addressed as ``wasbs://{container}@{account}.blob.core.windows.net/{path}``
and the session learns the account key through the Hadoop property
``fs.azure.account.key.{account}.blob.core.windows.net``. On a running session only the
unprefixed property takes effect; the ``spark.hadoop.`` form applies at launch time.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

BLOB_HOST = "blob.core.windows.net"
# The host in `abfs(s)` addresses of the same accounts.
LAKE_HOST = "dfs.core.windows.net"

# Environment variables that hold the storage account name and its key.
ACCOUNT_NAME_VAR = "AZURE_STORAGE_ACCOUNT_NAME"
ACCOUNT_KEY_VAR = "AZURE_STORAGE_ACCOUNT_KEY"


class MissingCredentialsError(RuntimeError):
    """Raised when the account name or key is not available."""


def container_uri(container: str, account: str, path: str = "", secure: bool = True) -> str:
    """Address of `path` inside a blob-storage container."""
    scheme = "wasbs" if secure else "wasb"
    return f"{scheme}://{container}@{account}.{BLOB_HOST}/{path.lstrip('/')}"


def account_key_property(account: str, host: str = BLOB_HOST) -> str:
    """Hadoop property carrying the key of a storage account for addresses with this host."""
    return f"fs.azure.account.key.{account}.{host}"


def authenticate_from_env(spark: SparkSession, env: Mapping[str, str] | None = None) -> str:
    """Give the session the account key found in the environment; returns the account name.

    The key then serves `wasb(s)` and `abfs(s)` addresses of the account.
    Raises MissingCredentialsError naming the unset variable. The key itself is never put in
    a message or a log line.
    """
    env = os.environ if env is None else env
    account = env.get(ACCOUNT_NAME_VAR) or ""
    key = env.get(ACCOUNT_KEY_VAR) or ""
    missing = [name for name, value in ((ACCOUNT_NAME_VAR, account), (ACCOUNT_KEY_VAR, key)) if not value]
    if missing:
        raise MissingCredentialsError(f"storage credentials not set: {', '.join(missing)}")
    for host in (BLOB_HOST, LAKE_HOST):
        spark.conf.set(account_key_property(account, host), key)
    return account


def blob_path(spark: SparkSession, container: str, path: str = "", account: str | None = None,
              env: Mapping[str, str] | None = None) -> str:
    """Address of `path` in a key-protected container, ready for a scan or an export.

    With no account given, the account name and key are taken from the environment and the
    session is authenticated (see `authenticate_from_env`).
    """
    if account is None:
        account = authenticate_from_env(spark, env)
    return container_uri(container, account, path)
