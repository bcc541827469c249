"""DataFrame-to-DataFrame operators over postings, marts and reviews."""
