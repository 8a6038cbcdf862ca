"""Jobs taking a session and paths: reports, audits, lake jobs and fleet loads."""
