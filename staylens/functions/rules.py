"""Counting rules for a summary, stored with its counts to prevent merging incompatible results."""

import json
from dataclasses import asdict, dataclass

from staylens.functions.stays import STANDARD_SCHEME, StayClass, StayScheme
from staylens.functions.temperature import FREEZING_POINT


@dataclass(frozen=True)
class CountingRules:
    """The stay classification scheme and the temperature above which a check-in is counted."""

    scheme: StayScheme = STANDARD_SCHEME
    warm_above: float = FREEZING_POINT

    def to_json(self) -> str:
        """Serialize the rules to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "CountingRules":
        """Deserialize rules from the output of :meth:`to_json`."""
        payload = json.loads(json_str)
        scheme = payload["scheme"]
        bands = tuple(StayClass(**band) for band in scheme["bands"])
        default = StayClass(**scheme["default"])
        tie_order = tuple(scheme["tie_order"])
        return cls(StayScheme(bands, default, tie_order), payload["warm_above"])

    def require_same(self, stored_rules: "CountingRules", location: object) -> None:
        """Raise ``ValueError`` if the stored counts were computed with different rules."""
        if stored_rules != self:
            raise ValueError(
                f"{location} was counted by other rules: above {stored_rules.warm_above} degrees, "
                f"in the classes {', '.join(stored_rules.scheme.tie_order)}"
            )


DEFAULT_RULES = CountingRules()
