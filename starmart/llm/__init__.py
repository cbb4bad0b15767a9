"""Text-corpus operators: cleaning, deduplicating, mixing and encoding documents at scale."""
