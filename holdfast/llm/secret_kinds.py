"""Secret detection rules and validators for the checksums embedded in credential formats."""

from __future__ import annotations

import base64
import hashlib
import json
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Standard encoding alphabets, and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. Every match of ``pattern`` must start with one of the ASCII ``keywords``.

    Keywords are case-insensitive, and any hex digit in a keyword matches every hex digit. A keyword
    must not be a substring of another keyword of the same kind. The secret is the capture group
    named ``secret``, or the full match if there is no such group. It is reported if it has at least
    ``shortest`` characters and passes ``check``. The reported span covers only the secret, or the
    full match if ``whole_match`` is set.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    shortest: int = 1
    check: Callable[[str], bool] = bool
    whole_match: bool = False


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the token body."""
    body = token.partition("_")[2][:-6]
    checksum = token[-6:]
    return zlib.crc32(body.encode()) == _decode_base_n(checksum, BASE62)


def has_base58_checksum(key: str) -> bool:
    """Return whether the key has a valid Base58Check checksum (four bytes of double SHA-256)."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32_checksum(key: str) -> bool:
    """Return whether the key has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    remainder = 1
    for value in (
        *(c >> 5 for c in prefix_bytes),
        0,
        *(c & 31 for c in prefix_bytes),
        *map(BECH32.index, data),
    ):
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(_BECH32_GENERATOR):
            remainder ^= generator * (overflow >> bit & 1)
    return remainder == 1


def has_token_header(token: str) -> bool:
    """Return whether the first segment decodes to a JWT header: a JSON object with ``alg``."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


# Issuer-independent secret patterns.
GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        shortest=6,
    ),
    SecretKind("access", ("AKIA",), "AKIA[A-Z0-9]+", shortest=20),
    SecretKind("hex", ("0" * 24,), "[0-9a-f]+", shortest=24),
)

# Published formats of specific credential types.
ISSUER_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        check=has_crc32_suffix,
    ),
    SecretKind("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", check=has_crc32_suffix),
    SecretKind(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        check=has_bech32_checksum,
    ),
    SecretKind(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        check=has_base58_checksum,
    ),
    SecretKind(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        check=has_token_header,
    ),
    SecretKind(
        "slack", ("xoxb-", "xoxp-", "xoxs-"), r"xox[bps]-\d+-[A-Za-z0-9-]+", shortest=24
    ),
    SecretKind(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----(?:[^-]|-(?!----))++"
        r"-----END (?:[A-Z]+ )?PRIVATE KEY-----",
    ),
    SecretKind(
        "url", ("://",), r"://[\w.%+-]++:(?P<secret>[\w.%+~!$&*=-]++)@", shortest=6
    ),
)

SECRET_KINDS = GENERIC_KINDS + ISSUER_KINDS
