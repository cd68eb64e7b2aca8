"""The consumer data platform: identities, the matching partner's keys and scores, and privacy requests."""
