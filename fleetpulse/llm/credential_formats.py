"""Labelled examples of credentials, drawn at random in the formats that services publish."""

from __future__ import annotations

import random
import string

DIGITS = string.digits
LETTERS = string.ascii_letters + DIGITS
URL_SAFE = LETTERS + "_-"
BASE64 = LETTERS + "+/"

# Fixed parts, and random parts as (characters, least length, greatest length).
PUBLISHED_FORMATS = {
    "github_token": ("ghp_", (LETTERS, 36, 36)),
    "github_fine_grained_token": ("github_pat_", (LETTERS, 22, 22), "_", (LETTERS, 59, 59)),
    "gitlab_token": ("glpat-", (URL_SAFE, 20, 20)),
    "slack_bot_token": ("xoxb-", (DIGITS, 12, 12), "-", (DIGITS, 12, 12), "-", (LETTERS, 24, 24)),
    "stripe_secret_key": ("sk_live_", (LETTERS, 24, 24)),
    "google_api_key": ("AIza", (URL_SAFE, 35, 35)),
    "npm_token": ("npm_", (LETTERS, 36, 36)),
    "sendgrid_key": ("SG.", (URL_SAFE, 22, 22), ".", (URL_SAFE, 43, 43)),
    "json_web_token": ("eyJ", (URL_SAFE, 17, 40), ".eyJ", (URL_SAFE, 20, 200), ".", (URL_SAFE, 43, 43)),
    "aws_secret_key": ((BASE64, 40, 40),),
}


def draw_credentials(name: str, n: int, seed: int = 0) -> list[str]:
    """``n`` made-up credentials of a published format; the same for the same seed."""
    draw = random.Random(f"{name} {seed}")

    def part(spec: str | tuple[str, int, int]) -> str:
        if isinstance(spec, str):
            return spec
        characters, least, greatest = spec
        return "".join(draw.choices(characters, k=draw.randint(least, greatest)))

    return ["".join(map(part, PUBLISHED_FORMATS[name])) for _ in range(n)]
