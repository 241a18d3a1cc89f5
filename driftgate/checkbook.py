"""Mapping of profiles to the three standard checks and any user-defined checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from driftgate.profiles import BUILT_IN_PROFILES, Profile
from driftgate.user_checks import SqlCheck, UserCheck

FRESHNESS = "freshness"
DUPLICATES = "duplicates"
VOLUME = "volume"
STANDARD_CHECKS = (FRESHNESS, DUPLICATES, VOLUME)


@dataclass(frozen=True)
class CheckBook:
    """Check definitions keyed by profile and check name. Defaults use None as the profile.

    A definition is either a user-defined check or a profile whose tables get the standard check of
    that name. A target fails any ``required`` check that is defined neither for its profile nor in
    the defaults. Instances are immutable; each ``with_`` method returns a new one.
    """

    definitions: Mapping[tuple[str | None, str], Profile | UserCheck] = field(
        default_factory=dict
    )
    required: tuple[str, ...] = STANDARD_CHECKS

    def with_profile(self, profile: Profile) -> CheckBook:
        """Register the three standard checks for targets that use ``profile``."""
        return self._with({(profile.name, name): profile for name in STANDARD_CHECKS})

    def with_default_profile(self, profile: Profile) -> CheckBook:
        """Fall back to ``profile`` for standard checks that a target's profile does not define."""
        return self._with({(None, name): profile for name in STANDARD_CHECKS})

    def with_check(
        self, name: str, check: str | UserCheck, profile: str | None = None
    ) -> CheckBook:
        """Register a SQL string or function as a check, replacing any with the same name."""
        return self._with(
            {(profile, name): SqlCheck(check) if isinstance(check, str) else check}
        )

    @property
    def profile_names(self) -> list[str]:
        return list(
            dict.fromkeys(name for name, _ in self.definitions if name is not None)
        )

    @property
    def profiles(self) -> list[Profile]:
        """The profiles used by the standard checks, in insertion order."""
        return list(
            dict.fromkeys(
                d for d in self.definitions.values() if isinstance(d, Profile)
            )
        )

    @property
    def standard_checks(self) -> set[str]:
        """The standard checks registered for at least one profile."""
        return {
            name for (_, name), d in self.definitions.items() if isinstance(d, Profile)
        }

    @property
    def prefixes(self) -> list[str]:
        """The scorecard prefixes of all profiles."""
        return list(
            dict.fromkeys(
                name for profile in self.profiles for name in profile.prefixes
            )
        )

    def checks_of(self, profile: str | None) -> dict[str, Profile | UserCheck | None]:
        """Return a profile's checks by name; undefined required checks map to None."""
        checks: dict[str, Profile | UserCheck | None] = dict.fromkeys(self.required)
        for scope in (None, profile):
            checks |= {
                name: d
                for (owner, name), d in self.definitions.items()
                if owner == scope
            }
        return checks

    def _with(
        self, overrides: Mapping[tuple[str | None, str], Profile | UserCheck]
    ) -> CheckBook:
        return replace(self, definitions={**self.definitions, **overrides})


STANDARD_BOOK = CheckBook(
    {
        (profile.name, name): profile
        for profile in BUILT_IN_PROFILES
        for name in STANDARD_CHECKS
    }
)
