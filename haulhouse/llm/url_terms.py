"""Default blocklist terms for the URL filter, covering adult, gambling, pharmaceutical, piracy and spam sites."""

# A single match is enough to block a URL.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)

# These terms also have benign uses, so blocking requires multiple matches with a total weight of at least 1.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "sex",
            "sexy",
            "nude",
            "nudes",
            "escort",
            "escorts",
            "erotic",
            "fetish",
        ),
        0.75,
    ),
    **dict.fromkeys(
        (
            "casino",
            "casinos",
            "poker",
            "roulette",
            "jackpot",
            "betting",
            "bets",
            "gambling",
        ),
        0.75,
    ),
    **dict.fromkeys(
        ("pills", "steroids", "payday", "spam", "backlinks", "torrent", "torrents"),
        0.75,
    ),
    **dict.fromkeys(
        (
            "bet",
            "slots",
            "lottery",
            "ads",
            "track",
            "pharmacy",
            "loans",
            "replica",
            "crack",
            "cams",
        ),
        0.5,
    ),
    **dict.fromkeys(
        (
            "free",
            "cheap",
            "buy",
            "win",
            "bonus",
            "cash",
            "hot",
            "live",
            "click",
            "farm",
        ),
        0.25,
    ),
}
