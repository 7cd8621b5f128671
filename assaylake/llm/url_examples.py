"""Synthetic labelled URLs for bootstrapping the URL filter until real labels are available.

URLs are generated from topic keywords and do not represent real sites. Both classes share the
same subdomains, TLDs and path templates, so only the keywords are predictive of the label.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from assaylake.session import create_small_dataframe

# Gambling, adult content, drugs, scams, piracy, and advertising or link spam.
_BLOCKED_WORDS = """
    casino poker bets betting jackpot roulette slots lotto adult porn xxx escort nude camgirl
    pills viagra steroids payday getrich giveaway replica warez keygen torrent
    spam adserver ads-click ads-tracker popunder clickbait backlinks
""".split()
_ALLOWED_WORDS = """
    news wiki docs library science university museum recipes travel weather health journal garden
    history music books school council research software forum photos sports energy review archive
    education clinic theatre railway maps language better alphabet roads downloads pillow hills
""".split()
_NEUTRAL_WORDS = (
    "best free top my the online daily world hub zone now plus city net web".split()
)
_LETTERS = "aaabccddeeeeefghhiiijkllmnnnooopqrrrssstttuuvwxyz"
_SEPARATORS = ("", "-", "-", ".")
_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.")
_TLDS = (".com", ".net", ".org", ".info", ".io", ".de", ".fr", ".es")
_PATHS = (
    "",
    "/",
    "/{number}",
    "/{language}/{number}/",
    "/{language}/{word}.html",
    "/{word}/{number}",
)


def generate_synthetic_labels(
    spark: SparkSession, num_rows: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate `url` and `blocked` (0 or 1) rows, deterministic per seed. One third are blocked."""
    rng = random.Random(seed)
    labels = [int(i % 3 == 0) for i in range(num_rows)]
    urls = [_generate_url(rng, _BLOCKED_WORDS if blocked else []) for blocked in labels]
    return create_small_dataframe(
        spark, list(zip(urls, labels)), "url string, blocked int"
    )


def _generate_url(rng: random.Random, keywords: list[str]) -> str:
    """Generate a random URL, with one of `keywords` (if any) in the host or, less often, path."""

    def random_token() -> str:
        gibberish = "".join(rng.choices(_LETTERS, k=rng.randint(3, 10)))
        return rng.choice(
            (
                gibberish,
                gibberish,
                rng.choice(_NEUTRAL_WORDS),
                rng.choice(_ALLOWED_WORDS),
            )
        )

    host_tokens = [random_token() for _ in range(rng.randint(1, 3))]
    path_token = random_token()
    path_template = rng.choice(_PATHS)
    if keywords and "{word}" in path_template and rng.random() < 0.5:
        path_token = rng.choice(keywords)
    elif keywords:
        host_tokens[rng.randrange(len(host_tokens))] = rng.choice(keywords)
    host = (
        rng.choice(_SUBDOMAINS)
        + rng.choice(_SEPARATORS).join(host_tokens)
        + rng.choice(_TLDS)
    )
    number = rng.randrange(100_000)
    language = rng.choice(("en", "de", "fr", "es"))
    return f"https://{host}{path_template.format(word=path_token, number=number, language=language)}"
