"""A small labelled URL table for the URL classifier. All hosts and paths are made up, under reserved domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Advertising, gambling, adult, pharmacy-spam, scam and malware pages.
BLOCKED = """
http://ads-x.example.org/banner/300x250
https://ads-network.example.com/click?id=81
http://cdn.ads-serve.example.net/pop/under.js
http://track.adserver.example/pixel.gif
https://promo.popup-ads.example/landing/9
http://casino-x.example.com/
https://www.casino-royal.example/en/slots/free-spins
http://m.casino-bonus.example.org/de/bonus
https://live.onlinecasino.example/roulette/table-4
http://best-bets.example/odds/today
https://free-bets.example.com/en/1077
http://www.sportsbets24.example.net/fr/live
https://poker-jackpot.example/join-now
http://slots.luckyjackpot.example/es/register
http://adult-x.example.com/en/3391
https://www.adult-videos.example/watch/5512
http://m.adult-chat.example.org/rooms/18plus
https://xxx-tube.example.net/video/777
http://free-porn.example/category/amateur
https://hot-sexcams.example/live
http://cheap-pills.example/buy/no-prescription
https://www.pills-online.example.com/en/viagra
http://m.pills-shop.example.net/de/12
https://pharmacy-discount.example/cialis-offer
http://replica-watches.example/sale/80-off
https://win-a-prize.example/claim?user=you
http://free-giftcard.example/survey/step1
https://crypto-doubler.example/deposit
http://spam-links.example/seo/backlinks/cheap
https://www.spam-mailer.example.org/bulk
http://payday-loans.example/apply/instant
https://secure-login-verify.example/account/update.php
http://download-crack.example/keygen/office
https://warez-torrents.example/full-version/setup.exe
http://get-rich-quick.example/blog/secret-method
https://miracle-diet.example/lose-weight-fast
""".split()

#: News, reference, education, public, technical, shop and personal pages.
ALLOWED = """
http://news.example.org/politics/2026/03/budget-vote
https://www.daily-news.example.com/en/18230
http://m.city-herald.example/sport/results
https://blog.gardening.example.net/de/tomatoes
http://blog.travelnotes.example.com/fr/10233.html
https://www.cooking-at-home.example/recipes/lentil-soup
http://wiki.example.org/History_of_glass
https://en.encyclopedia.example/article/Photosynthesis
http://docs.software.example/reference/api/strings.html
https://forum.linuxhelp.example.net/t/disk-full/4410
http://www.university.example.edu/courses/algebra
https://library.example.edu/catalogue/item/99120
http://journal.physics.example/vol12/issue3/paper7.pdf
https://www.cityhall.example.gov/services/waste
http://health.example.gov/vaccination/schedule
https://museum.example.org/exhibitions/current
http://www.railway.example/timetable?from=north&to=south
https://weather.example.net/forecast/tomorrow
http://shop.books.example.com/novels/winter-house
https://www.furniture.example/chairs/oak
http://bikes.example.com/en/24501
https://m.hospital.example.org/de/departments
http://www.chessclub.example/members/ranking
https://blog.astronomy.example.org/es/2025/comet
http://people.example.edu/jm/index.html
https://www.football-history.example/season/1974
http://school.example.net/en/20111?page=2&ref=x
https://code.example/projects/parser/issues/17
http://theatre.example.com/programme/may
https://www.birdwatching.example.org/fr/guide#owls
http://legal.example/statutes/tenancy/section-12
https://radio.example.net/shows/morning
http://www.carpentry.example.com/de/10101/
https://maps.example/region/lakes
http://m.recipes.example.org/es/15004
https://archive.example.org/letters/1881
""".split()


#: Paths that say nothing. Every host is listed with each of them too, so that the classifier doesn't take them for a sign.
NEUTRAL_PATHS = ("", "/", "/en/20311", "/de/11844.html", "/fr/14072/", "/es/40125")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Columns url and blocked (1 or 0)."""
    def listed(urls: list[str], blocked: int) -> DataFrame:
        own = spark.range(1).select(F.explode(F.split(F.lit("\n".join(urls)), "\n")).alias("url"))
        host = F.regexp_extract("url", "^[^/]*//[^/]*", 0)
        paths = F.array("url", *(F.concat(host, F.lit(path)) for path in NEUTRAL_PATHS))
        return own.select(F.explode(paths).alias("url"), F.lit(blocked).alias("blocked"))

    return listed(BLOCKED, 1).unionByName(listed(ALLOWED, 0))
