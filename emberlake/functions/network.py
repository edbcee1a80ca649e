"""IPv4 address parsing and CIDR matching."""

from __future__ import annotations

from collections.abc import Iterable
from ipaddress import IPv4Network

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED_QUAD = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted-quad address to its 32-bit value; null if it is invalid or has leading zeros or spaces."""
    octets = F.split(address, r"\.")
    value = sum(
        octets[position].try_cast("long") * 256 ** (3 - position)
        for position in range(4)
    )
    return F.when(address.rlike(_DOTTED_QUAD), value)


def in_networks(address: Column, networks: Iterable[str]) -> Column:
    """Check whether the address is in any of the CIDR ranges; false for hostnames, IPv6 and null."""
    address_long = ipv4_to_long(address)
    is_match = F.lit(False)
    for network in map(IPv4Network, networks):
        is_match |= address_long.bitwiseAND(int(network.netmask)).eqNullSafe(
            int(network.network_address)
        )
    return is_match
