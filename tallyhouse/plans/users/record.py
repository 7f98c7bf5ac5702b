"""The user record schema shared by Avro files, delimited files and databases."""

from __future__ import annotations

from importlib import resources

USER_FIELDS = ["id", "username"]
USER_SCHEMA = "id bigint, username string"
USER_AVRO_SCHEMA = (
    resources.files(__package__).joinpath("user.avsc").read_text(encoding="utf-8")
)

# Partition column for imported users, with one partition per registration year.
YEAR_KEY = "regyear"
