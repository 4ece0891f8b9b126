"""The data providers. To add one, subclass `Provider` and pass it to the jobs."""

from macroloom.sources.providers.base import METADATA, OBSERVATIONS, Provider, Request
from macroloom.sources.providers.fred import Fred
from macroloom.sources.providers.valet import Valet

FRED = Fred()
VALET = Valet()
PROVIDERS = (FRED, VALET)

__all__ = [
    "FRED",
    "METADATA",
    "OBSERVATIONS",
    "PROVIDERS",
    "VALET",
    "Provider",
    "Request",
]
