"""Registry of supported marketplaces. To add one, subclass ``Site`` and register an instance in ``ALL_SITES``."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.branches import case_when
from shelftalk.sites.az import Az
from shelftalk.sites.base import Site
from shelftalk.sites.hb import Hb
from shelftalk.sites.n11 import N11
from shelftalk.sites.ty import Ty

ALL_SITES: dict[str, Site] = {site.code: site for site in (Hb(), Az(), N11(), Ty())}
SITE_CODES = tuple(ALL_SITES)


def resolve_sites(codes: Iterable[str]) -> list[Site]:
    """Return the distinct sites for the given codes. Raise ``ValueError`` if a code is unknown or none is given."""
    requested_codes = set(codes)
    if not requested_codes or not requested_codes <= ALL_SITES.keys():
        raise ValueError(
            f"choose sites among {', '.join(ALL_SITES)}; got {sorted(requested_codes)}"
        )
    return [site for code, site in ALL_SITES.items() if code in requested_codes]


def per_site(
    build_expr: Callable[[Site], object], sites: Sequence[Site] | None = None
) -> Column:
    """Build a CASE expression on ``source`` from the column or literal that ``build_expr`` returns for each site."""
    source = F.col("source")
    return case_when(
        (source == site.code, build_expr(site)) for site in sites or ALL_SITES.values()
    )
