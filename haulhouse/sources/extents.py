"""Track which rows of a source's Bronze table a job has processed."""

import json
from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Extent:
    """A set of batches, plus optional raw history, up to an ingestion cutoff.

    Batches are identified by partition path, such as "run_id=a/batch_id=0". Ingestion timestamps are not
    sufficient: a stream or resumed run may commit a batch with an earlier timestamp than the previous one.
    """

    batches: frozenset[str]
    history_dir: str | None = None
    ingested_through: datetime | None = None

    def includes(self, other: "Extent") -> bool:
        return (
            self.batches >= other.batches
            and self.history_dir == other.history_dir
            and (self.ingested_through or datetime.max)
            >= (other.ingested_through or datetime.max)
        )

    def to_json(self) -> str:
        cutoff = self.ingested_through and self.ingested_through.isoformat()
        return json.dumps(
            {
                "batches": sorted(self.batches),
                "history_dir": self.history_dir,
                "through": cutoff,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Extent":
        payload = json.loads(text)
        cutoff = payload["through"] and datetime.fromisoformat(payload["through"])
        return cls(frozenset(payload["batches"]), payload["history_dir"], cutoff)
