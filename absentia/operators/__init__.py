"""Reusable DataFrame operators: episodes, absences, containment, extraction, cleaning, audits."""
