"""Configuration of a migration run: constants stamped on CRM records and hand fixes.

The values that identify a particular organisation's CRM (record type IDs,
account remaps, name patches) are configuration, never code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MigrationConfig:
    # Constants stamped on every opportunity.
    opportunity_name: str = "Ticket Sale"
    opportunity_stage: str = "Closed"
    opportunity_record_type: str = "RT00000000000OPPTY"
    # How an opportunity's amount is formed: one representative line, or the sum.
    amount: str = "representative"
    # Account IDs to replace on both opportunities and lines: {old: new}.
    account_remap: dict[str, str] = field(default_factory=dict)
