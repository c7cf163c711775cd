"""Constants for input values and output labels, and the default thresholds for every rule."""

from dataclasses import asdict, dataclass, fields, replace
from datetime import timedelta

# Input values that the rules match on. Matching is exact, including case and whitespace.
SUCCESS = "Success"
FAILED = "Failed"
READ_ACTIONS = ("View", "Query")
TRANSFER_ACTIONS = ("Download", "Export")

# Labels written to the flagged_threat column.
NO_THREAT = "None"
BRUTE_FORCE = "Brute Force"
IMPOSSIBLE_TRAVEL = "Impossible Travel"
MIDNIGHT_EXFILTRATION = "Midnight Exfiltration"
SLOW_LEAK = "Volume Anomaly (Slow Leak)"
LOGIN_THREAT_LABELS = (NO_THREAT, BRUTE_FORCE, IMPOSSIBLE_TRAVEL)
ACCESS_THREAT_LABELS = (NO_THREAT, MIDNIGHT_EXFILTRATION, SLOW_LEAK)

# Segments written to the customer_segment column, highest priority first.
CHURNED = "Churned"
AT_RISK_VIP = "At-Risk VIP"
NEW_ACTIVE = "New Active"
CHAMPION = "Champion"
STANDARD = "Standard"
CUSTOMER_SEGMENTS = (CHURNED, AT_RISK_VIP, NEW_ACTIVE, CHAMPION, STANDARD)

# Time window within which failed logins count as a single attack.
ATTACK_WINDOW = timedelta(minutes=5)
# Maximum inactivity gap within an employee's work session.
WORK_SESSION_GAP = timedelta(minutes=30)


@dataclass(frozen=True)
class LoginRules:
    """Thresholds for the account-takeover rules. A value must exceed its threshold to be flagged.

    Attributes:
        max_failures: Maximum number of failed logins allowed from one IP address.
        max_kmh: Maximum plausible travel speed between two logins, just above airliner speed.
    """

    max_failures: int = 15
    max_kmh: float = 1000.0


@dataclass(frozen=True)
class InsiderRules:
    """Thresholds for the insider-threat rules. A value must exceed its threshold to be flagged.

    Attributes:
        massive_bytes: Maximum transfer size allowed outside an employee's shift.
        max_z: Maximum robust z-score considered normal for an employee.
        min_bytes: Size floor below which even an anomalous transfer is not flagged as a leak.
    """

    massive_bytes: int = 1_000_000_000
    max_z: float = 3.5
    min_bytes: int = 100_000_000


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds for customer segmentation.

    Attributes:
        top_quantile: Accounts above this quantile of lifetime value are top spenders.
        recent_days: Maximum days of inactivity for an account to count as active.
        risk_days: Days of inactivity after which a top spender is at risk.
        churn_days: Days of inactivity after which any account counts as churned.
        new_days: Age in days at which an account is no longer new.
    """

    top_quantile: float = 0.75
    recent_days: int = 14
    risk_days: int = 30
    churn_days: int = 90
    new_days: int = 60


Rules = LoginRules | InsiderRules | SegmentRules


@dataclass(frozen=True)
class Limits:
    """Combined thresholds for all rules, passed to every job that applies a rule."""

    logins: LoginRules = LoginRules()
    insiders: InsiderRules = InsiderRules()
    segments: SegmentRules = SegmentRules()

    def by_name(self) -> dict[str, float]:
        """Return all limits as a flat dict keyed by field name, such as ``max_failures``."""
        return {
            name: value
            for rules in asdict(self).values()
            for name, value in rules.items()
        }

    def changed(self, **limits: float) -> "Limits":
        """Return a copy with the given limits overridden."""
        if unknown_names := limits.keys() - self.by_name().keys():
            raise TypeError(
                f"there is no limit named {', '.join(sorted(unknown_names))}"
            )

        def apply_overrides(rules: Rules) -> Rules:
            return replace(
                rules, **{name: limits[name] for name in limits.keys() & asdict(rules)}
            )

        return Limits(
            *[apply_overrides(getattr(self, field.name)) for field in fields(self)]
        )
