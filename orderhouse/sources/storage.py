"""Access storage from Python tasks using the session's Hadoop configuration.

Python workers cannot call Hadoop's connectors, and Arrow's file systems do not read its settings.
Each location's endpoint and credentials are therefore resolved once and serialized with the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyarrow import fs

SettingsProvider = Callable[[str], Mapping[str, str]]

_SUPPORTED_SCHEMES = "file, hdfs, s3a, gs, wasbs or abfss"
# Maps Hadoop S3A configuration keys to Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class Storage:
    """The class name and options of an Arrow file system. Its ``repr`` omits credentials."""

    kind: str
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)
    bucket: str = ""

    @classmethod
    def of(cls, uri: str, get_settings: SettingsProvider) -> Storage:
        """Resolve a URI's storage backend. ``get_settings`` looks up Hadoop settings by prefix.

        Raises ``ValueError`` for an unsupported scheme or a missing credential. Does not connect
        to the backend.
        """
        scheme, authority, _ = _split_uri(uri)
        if scheme == "file":
            return cls("LocalFileSystem")
        if scheme == "hdfs":
            extra_conf = {
                f"dfs.{key}": value for key, value in get_settings("dfs.").items()
            }
            host = f"hdfs://{authority}" if authority else "default"
            return cls(
                "HadoopFileSystem", {"host": host, "port": 0, "extra_conf": extra_conf}
            )
        if scheme in ("wasb", "wasbs", "abfs", "abfss"):
            container, _, host = authority.partition("@")
            return cls(
                "AzureFileSystem",
                _azure_options(container, host, get_settings),
                container,
            )
        if "@" in authority:
            raise ValueError(
                "Credentials belong in the session's settings, not in a location"
            )
        if scheme in ("s3", "s3a", "s3n"):
            return cls("S3FileSystem", _s3_options(authority, get_settings), authority)
        if scheme == "gs":
            project_id = get_settings("fs.gs.").get("project.id")
            return cls("GcsFileSystem", {"project_id": project_id}, authority)
        raise ValueError(
            f"Raw files cannot be kept under '{scheme}:'; use {_SUPPORTED_SCHEMES}"
        )

    def connect(self) -> fs.FileSystem:
        return getattr(fs, self.kind)(**self.options)

    def path(self, uri: str) -> str:
        """Convert a URI in this storage backend to an Arrow file system path."""
        return self.bucket + _split_uri(uri)[2]


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Split a URI into scheme, authority and path. As in Hadoop, the path is taken literally."""
    match = re.fullmatch(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(.*)", uri, re.DOTALL)
    if not match:
        raise ValueError("A storage location must be a URI with a scheme")
    return match[1].lower(), match[2] or "", match[3]


def _s3_options(bucket: str, get_settings: SettingsProvider) -> dict[str, str]:
    conf = {**get_settings("fs.s3a."), **get_settings(f"fs.s3a.bucket.{bucket}.")}
    options = {
        option: conf[key] for key, option in _S3_OPTIONS.items() if conf.get(key)
    }
    if ("access_key" in options) != ("secret_key" in options):
        raise ValueError("Set both fs.s3a.access.key and fs.s3a.secret.key, or neither")
    return options


def _azure_options(
    container: str, host: str, get_settings: SettingsProvider
) -> dict[str, str]:
    conf, (account, _, service) = get_settings("fs.azure."), host.partition(".")
    domain = service.partition(".")[2]
    options = {
        "account_name": account,
        "blob_storage_authority": f".blob.{domain}",
        "dfs_storage_authority": f".dfs.{domain}",
    }
    if key := conf.get(f"account.key.{host}"):
        return options | {"account_key": key}
    if token := conf.get(f"sas.{container}.{host}") or conf.get(
        f"sas.fixed.token.{host}"
    ):
        return options | {"sas_token": "?" + token.removeprefix("?")}
    raise ValueError(
        f"Set fs.azure.account.key.{host} or fs.azure.sas.{container}.{host}"
    )
