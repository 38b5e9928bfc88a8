"""Output folder layout of the batch job."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputLayout:
    """Paths under a job's output folder; ``Warehouse`` adds ``tables`` and ``exports``."""

    folder: str

    def raw(self, name: str) -> str:
        """Return the path of a source's raw snapshot."""
        return f"{self.folder}/raw/{name}"

    def processed(self, name: str) -> str:
        """Return the path of the processed trips or one of their aggregates."""
        return f"{self.folder}/processed/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path of quarantined records and their rejection reasons."""
        return f"{self.folder}/quarantine/{name}"

    def report(self, name: str) -> str:
        """Return the journal path for the named report."""
        return f"{self.folder}/reports/{name}"

    @property
    def progress(self) -> str:
        """The path of the journal that tracks the batch job's completed steps."""
        return f"{self.folder}/progress"
