"""A seed dataset of labelled URLs for users without their own training data.

The sites are synthetic and use the reserved top-level domain ``example``. Blocked sites cover
gambling, drug sales, adult content, advertising and tracking, link farms and scams.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_BLOCKED_SITES = """
    royal-casino casino-bonus onlinecasino24 casino-slots live-casino lucky-slots slots-jackpot
    poker-win poker-bonus live-poker win-big-jackpot spin-and-win lotto-win lucky-lotto free-spins
    sports-bets best-bets bets-online live-bets betting-bonus
    diet-pills pills-online sleeping-pills pharma-pills cheap-viagra viagra-discount cheap-meds
    discount-meds cheap-replica replica-discount steroids-pharma buy-steroids
    adult-videos adult-dating hot-adult adult-cams xxx-tube free-porn porn-xxx porn-tube sex-cams
    sex-dating hot-escorts escorts-xxx
    ads-server popup-ads ads-network banner-ads ads-clicks click-track track-pixel pixel-tracker
    affiliate-track popup-clicks banner-affiliate
    link-farm content-farm click-farm seo-spam spam-mailer spam-links bulk-spam buy-backlinks
    seo-backlinks buy-followers
    free-money free-gift-cards quick-money payday-loans quick-loans free-warez warez-crack
    crack-keygen crypto-bonus free-crypto
"""

_ALLOWED_SITES = """
    city-library daily-news weather open-science university encyclopedia history-museum
    compiler-docs gardening-forum recipes health-service parliament mountain-walks the-herald
    mathematics train-times theatre school-lessons law-reports poetry-archive home-repair
    statistics-office bird-watching dictionary astronomy chess-club orchestra software-notes
    travel-guide football research-papers northern-post language-course river-trust art-gallery
    family-kitchen national-parks book-reviews engineering town-council medical-journal film-archive
    photography questions radio climate-data economics philosophy consumer-advice teachers maps
    open-textbooks heritage nature-notes zeitung journal cocina atlas standards almanac letters
    winter-sports online-library railway-network roads-authority discussion bibliothek stadtwerke
    wissenschaft mairie patrimoine ayuntamiento noticias lumora vexel orbiq tandor kivu nexa quillon
    brisa
"""

_SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")

# Generic paths found on any site, and paths that indicate spam injected into a legitimate site.
_ORDINARY_PATHS = (
    "/",
    "/index.html",
    "/en/about",
    "/de/seite/12",
    "/fr/2024/05/",
    "/es/inicio",
)
_BLOCKED_PATHS = (
    "/casino-bonus/",
    "/buy-cheap-viagra.html",
    "/xxx/porn",
    "/warez/crack-keygen",
)


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Build ``(url, blocked)`` rows. Generic paths appear on every site so they carry no signal."""
    subdomains = itertools.cycle(_SUBDOMAINS)
    allowed_sites = _ALLOWED_SITES.split()
    pages = [
        *itertools.product(_BLOCKED_SITES.split(), _ORDINARY_PATHS, [True]),
        *itertools.product(allowed_sites, _ORDINARY_PATHS, [False]),
        *zip(
            allowed_sites[::2], itertools.cycle(_BLOCKED_PATHS), itertools.repeat(True)
        ),
    ]
    rows = [
        {"url": f"https://{next(subdomains)}{site}.example{path}", "blocked": blocked}
        for site, path, blocked in pages
    ]
    rows_col = from_json(
        lit(json.dumps(rows)), "array<struct<url string, blocked boolean>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(rows_col))
