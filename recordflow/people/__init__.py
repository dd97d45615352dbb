"""Quality checks, privacy audits and reports over ingested users."""
