"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed findings are available.

All credentials here are fake: they are randomly generated to match the formats of real ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import count, islice
from random import Random
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import create_lookup_table
from tallyhouse.llm.secret_candidates import DICTIONARY, find_candidates

FINDING_COLUMNS = "path string, kind string, before string, value string, after string, is_secret boolean"

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_DICTIONARY_WORDS = sorted(DICTIONARY)

# Well-known token formats: the prefix, then the alphabet and length of the random suffix.
_VENDOR_TOKENS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("xoxb-", _BASE62 + string.digits * 3 + "--", 50),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("npm_", _BASE62, 36),
    ("hf_", string.ascii_letters, 34),
    ("eyJ", _BASE62 + "_-", 120),
)
_KEY_NAMES = (
    "token",
    "secret",
    "api_key",
    "apiKey",
    "access_token",
    "auth_token",
    "client_secret",
    "secret_key",
    "private_key",
    "aws_secret_access_key",
    "credentials",
)
_PASSWORD_NAMES = ("password", "passwd", "pwd", "db_password", "passphrase")
_NON_SECRET_NAMES = (
    "commit",
    "sha",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "revision",
    "id",
    "uuid",
    "request_id",
    "trace_id",
    "build",
    "integrity",
    "fingerprint",
    "public_key",
    "cache_key",
    "primary_key",
)
_ASSIGNMENTS = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    '"{}": "{}",',
    "{}: {}",
    "export {}={}",
    "{} = {}",
)
_KEY_LINE_BREAKS = ("\n", "\r\n", "\n        ", " ", "\\n")
_PLACEHOLDERS = ("{}", "<{}>", "${{{}}}", "{{{{{}}}}}", "settings.{}", "{}()", "{}123")

_GENERIC_PATHS = (
    "",
    "",
    "",
    "web",
    "src/main.py",
    "lib/client.js",
    "forum/posts",
    "notes.txt",
)
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/secrets.tf",
    "settings.py",
    "credentials.json",
)
_EXAMPLE_PATHS = (
    "README.md",
    "docs/guide.md",
    "tests/test_login.py",
    "examples/demo.js",
    "fixtures/users.json",
)


def generate_synthetic_findings(
    spark: SparkSession, num_findings: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate synthetic findings in the schema `train_secret_model` expects. About 40% are labelled as secrets."""
    return create_lookup_table(
        spark, islice(_ExampleGenerator(seed).findings(), num_findings), FINDING_COLUMNS
    )


class _ExampleGenerator(Random):
    """Generates lines of text that contain either a credential or a false positive."""

    def findings(self) -> Iterator[tuple]:
        for index in count():
            is_secret = index % 5 < 2
            path = self.choice(
                self.choice(
                    [_GENERIC_PATHS, _GENERIC_PATHS, _PRODUCTION_PATHS, _EXAMPLE_PATHS]
                )
            )
            line, value = self._secret() if is_secret else self._look_alike()
            if self.random() < 0.05:
                # A weak password is a secret in production config but a false positive in docs and tests.
                path = self.choice(_PRODUCTION_PATHS if is_secret else _EXAMPLE_PATHS)
                value = self._weak_password()
                line = self._assignment(_PASSWORD_NAMES, value)
            for candidate in find_candidates(f"{self._prose()} {line} {self._prose()}"):
                if candidate.value == value or not is_secret:
                    yield path, candidate.kind, candidate.before, candidate.value, candidate.after, is_secret

    def _secret(self) -> tuple[str, str]:
        key = self._random_key()
        password = self._password()
        token = self._vendor_token()
        separator = self.choice(_KEY_LINE_BREAKS)
        pem_body = separator.join(
            self._drawn(_BASE64, 64) for _ in range(self.randint(1, 25))
        )
        example_weights = {
            (self._assignment(_KEY_NAMES, key), key): 10,
            (self._assignment(_PASSWORD_NAMES, password), password): 3,
            (self._assignment(_KEY_NAMES, token), token): 1,
            (token, token): 3,
            (f"Authorization: Bearer {key}", key): 1,
            (self._database_url(password), password): 1,
            (
                f"-----BEGIN PRIVATE KEY-----{separator}{pem_body}{separator}-----END PRIVATE KEY-----",
                pem_body,
            ): 1,
        }
        return self.choices(list(example_weights), list(example_weights.values()))[0]

    def _look_alike(self) -> tuple[str, None]:
        prefix, _, length = self.choice(_VENDOR_TOKENS)
        example_weights = {
            self._assignment(_KEY_NAMES + _PASSWORD_NAMES, self._placeholder()): 8,
            self._assignment(_NON_SECRET_NAMES, self._random_key()): 6,
            f"{self.choice(_NON_SECRET_NAMES)} {self._random_key()}": 1,
            self._digest(): 2,
            self._drawn(string.digits, self.randint(16, 24)): 2,
            f"{self._identifier()}-{self.randint(1, 2030)}-{self._identifier()}": 2,
            f"https://example.com/{self._identifier()}/{self.choice([self._digest(), self.randint(1, 99999)])}": 2,
            prefix + self.choice([self._filler(length), self._identifier() * 2]): 1,
            self._database_url(self._placeholder()): 1,
        }
        return (
            self.choices(list(example_weights), list(example_weights.values()))[0],
            None,
        )

    def _assignment(self, names: tuple[str, ...], value: str) -> str:
        name = self.choice(names)
        return self.choice(_ASSIGNMENTS).format(
            self.choice([name, name, name.upper()]), value
        )

    def _database_url(self, password: str) -> str:
        scheme = self.choice(["postgres", "mysql", "redis", "https"])
        return f"{scheme}://{self._word()}:{password}@{self._word()}.example"

    def _digest(self) -> str:
        digest = self._drawn(_HEX, self.choice([32, 40, 64]))
        return self.choice(
            [
                digest,
                digest,
                digest.upper(),
                str(UUID(int=self.getrandbits(128), version=4)),
            ]
        )

    def _random_key(self) -> str:
        key = self._drawn(self.choice([_BASE62, _BASE64]), self.randint(16, 64))
        return self.choice([self._digest(), self._digest(), key, key + "="])

    def _vendor_token(self) -> str:
        prefix, alphabet, length = self.choice(_VENDOR_TOKENS)
        return prefix + self._drawn(alphabet, length)

    def _password(self) -> str:
        passphrase = f"{self._word().title()}{self.randint(0, 99)}{self.choice('!#$%&*')}{self._word()}"
        return self.choice(
            [self._drawn(_BASE62 + "!#$%&*", self.randint(8, 24)), passphrase]
        )

    def _weak_password(self) -> str:
        return f"{self._word()}{self._word()}{self.randint(1, 2030)}"

    def _placeholder(self) -> str:
        placeholder = self.choice(_PLACEHOLDERS).format(self._identifier())
        return self.choice(
            [placeholder, placeholder, placeholder, self._filler(self.randint(8, 40))]
        )

    def _filler(self, length: int) -> str:
        pattern = self.choice(
            ["x", "X", "*", "0", "1234567890", _HEX, string.ascii_lowercase, "abc123"]
        )
        return (pattern * length)[:length]

    def _identifier(self) -> str:
        words = self.sample(_DICTIONARY_WORDS, self.randint(1, 4))
        return self.choice(
            [
                "_".join(words),
                "_".join(words).upper(),
                "-".join(words),
                "".join(map(str.title, words)),
            ]
        )

    def _prose(self) -> str:
        """Generate surrounding text. Keywords are mixed in as noise, so only those nearest the value are predictive."""
        keyword = self.choice(_KEY_NAMES + _PASSWORD_NAMES + _NON_SECRET_NAMES)
        noise = [
            keyword,
            f"{self._word()}@example.com",
            "https://example.com",
            self.choice(_DICTIONARY_WORDS),
        ]
        return " ".join(
            self._word() if self.randrange(3) else self.choice(noise)
            for _ in range(self.randrange(4))
        )

    def _word(self) -> str:
        return "".join(
            self.choice("bcdfghlmnprstvw") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
