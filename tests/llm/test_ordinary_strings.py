"""Secret scans leave addresses, paths and names alone, and still find random keys. All strings are made up."""

import itertools
import random
import string

from dormkit.llm.secrets import redact_secrets

HOSTS = ["https://github.com/Microsoft/TypeScript/issues/", "https://www.news-site.org/World/Europe-Today-", "https://en.wiki-pages.org/wiki/History_of_The_Town_",
         "/usr/local/lib/Python3/SitePackages/NumberTools/v", "C:/Users/MadeUp/Documents/Reports2024/Final_Version_", "src/main/java/org/sample/AbstractSingletonProxyFactoryBean",
         "AbstractSingletonProxyFactoryBean", "getUserAccountSettingsByIdentifierV", "https://video.host.tv/Channel/SeasonOne/Episode-", "TheQuickBrownFoxJumpsOverTheLazyDog"]
ENDS = ["2", "12345", "2024/Summary", "7-Part2.html", "1999_(Film)", "42#Section3", "3/ReadMe.md", "10/Index.html?page=2", "88Test", "5/Setup/Guide1",
        "64Bit", "2/Section-4/Chapter9", "17.Overview", "365Days", "21/Main/App.tsx", "8_Draft", "100/Images/Photo12.jpg", "6/ListView", "31/Old", "9/Notes/Week3",
        "404NotFound", "11/Map"]


def test_ordinary_strings_stay(spark):
    ordinary = ["".join(p) for p in itertools.product(HOSTS, ENDS)]
    kept = redact_secrets(spark.createDataFrame([(s, f"See {s} for more.") for s in ordinary], "own string, text string"))
    lost = [r["own"] for r in kept.collect() if r["own"] not in r["text"]]
    assert len(ordinary) >= 200 and len(lost) <= len(ordinary) // 100, lost


def test_random_keys_are_found(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits + "/+") for _ in range(40)) for _ in range(300)]
    left = [r["own"] for r in redact_secrets(spark.createDataFrame([(k, f"use {k} here") for k in keys], "own string, text string")).collect()
            if r["own"] in r["text"]]
    assert len(left) <= 6
