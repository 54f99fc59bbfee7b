"""Labelled examples of common credential formats. All are randomly generated; none is a real credential."""

import random
import re
import string

_ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "upper": string.digits + string.ascii_uppercase,
    "word": string.digits + string.ascii_letters,
    "url": string.digits + string.ascii_letters + "_-",
}

# Formats as documented by their issuers: literal text with an {alphabet:length} placeholder per random segment.
# Variable lengths are written as min-max. Values longer than max are also detected, but those shorter than min are not.
FORMATS = {
    "aws_session_key": "ASIA{upper:16}",
    "digitalocean_token": "dop_v1_{hex:64}",
    "github_token": "ghp_{word:36}",
    "github_fine_grained_token": "github_pat_{word:22}_{word:59}",
    "gitlab_token": "glpat-{url:20}",
    "google_api_key": "AIza{url:35}",
    "json_web_token": "eyJ{url:17-48}.eyJ{url:7-58}.{url:43-86}",
    "npm_token": "npm_{word:36}",
    "sendgrid_key": "SG.{url:22}.{url:43}",
    "slack_token": "xoxb-{digit:10-13}-{digit:10-13}-{word:24}",
    "stripe_key": "sk_live_{word:24-99}",
}


def generate_example_credentials(
    per_format: int = 200, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``per_format`` ``(kind, value)`` rows for each of ``FORMATS``. The first of each has minimum length."""
    rng = random.Random(seed)

    def fill_template(template: str, use_min_length: bool) -> str:
        def generate_segment(match: re.Match) -> str:
            length = (
                int(match[2])
                if use_min_length or not match[3]
                else rng.randint(int(match[2]), int(match[3]))
            )
            return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

        return re.sub(r"{(\w+):(\d+)(?:-(\d+))?}", generate_segment, template)

    return [
        (kind, fill_template(template, i == 0))
        for i in range(per_format)
        for kind, template in FORMATS.items()
    ]
