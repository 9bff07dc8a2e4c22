"""The installation config file: database connections and installation-specific names."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Self

from typeshift.errors import RepositoryError
from typeshift.schema import ARCHIVE_TABLES, ENTITY_TABLES, LIVE_TABLES
from typeshift.sources.database import Database
from typeshift.sources.layout import STANDARD_LAYOUT, Layout

_STORES = {
    "entity": {"live": ENTITY_TABLES},
    "document": {"archive": ARCHIVE_TABLES, "live": LIVE_TABLES},
}


@dataclass(frozen=True)
class Installation:
    """Connection settings and name overrides for a repository.

    ``live`` and ``archive`` hold ``Database`` constructor arguments. They contain no password, but
    may set ``password_env`` to the environment variable that holds it. ``aliases`` is passed to
    ``parse_mapping``.
    """

    layout: Layout = STANDARD_LAYOUT
    aliases: dict[str, str] = field(default_factory=dict)
    live: dict | None = field(default=None, repr=False)
    archive: dict | None = field(default=None, repr=False)

    @classmethod
    def from_json(cls, text: str) -> Self:
        try:
            settings = json.loads(text)
            return cls(**settings | {"layout": Layout(**settings.get("layout", {}))})
        except (AttributeError, TypeError, ValueError) as error:
            raise RepositoryError(
                f"the installation file is not valid: {error}"
            ) from None

    def databases(
        self, system: str, ask_password: Callable[[str], str] | None = None
    ) -> dict[Database, tuple[str, ...]]:
        """Map each database of the entity or document repository to its table names."""
        stores = _STORES[system].items()
        return {self._database(store, ask_password): tables for store, tables in stores}

    def _database(
        self, store: str, ask_password: Callable[[str], str] | None
    ) -> Database:
        settings = dict(getattr(self, store) or {})
        env_var = settings.pop("password_env", None)
        if ask_password:
            password = ask_password(f"Password of the {store} database: ")
        elif env_var and env_var not in os.environ:
            raise RepositoryError(f"the environment variable {env_var} is not set")
        else:
            password = os.environ[env_var] if env_var else None
        try:
            return Database(password=password, layout=self.layout, **settings)
        except TypeError as error:
            raise RepositoryError(
                f"the {store} database is not described right: {error}"
            ) from None
