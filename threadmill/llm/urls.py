"""Column expressions for parsing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# Common second-level labels in country-code public suffixes, as in ``co.uk``.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the path, excluding the query and fragment, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def extract_public_suffix(host: Column) -> Column:
    """Extract the host's public suffix, or an empty string for an IP address."""
    return when(_is_ip_address(host), "").otherwise(_last_labels(host, 0))


def extract_registered_domain(host: Column) -> Column:
    """Extract the registered domain (public suffix plus one label), or the address itself for an IP host."""
    return when(_is_ip_address(host), _normalize_host(host)).otherwise(
        _last_labels(host, 1)
    )


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?:\d*\z|\.\z", "")


def _is_ip_address(host: Column) -> Column:
    return _normalize_host(host).rlike(r"\A(\[|[\d.]+\z)")


def _last_labels(host: Column, extra_labels: int) -> Column:
    hostname = _normalize_host(host)
    has_two_label_suffix = hostname.rlike(
        rf"\.({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z"
    )
    longer = substring_index(hostname, ".", -2 - extra_labels)
    shorter = substring_index(hostname, ".", -1 - extra_labels)
    return when(has_two_label_suffix, longer).otherwise(shorter)
