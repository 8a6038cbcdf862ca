"""DataFrame → DataFrame steps: conforming, retention audits, headers, specs, quality, reports."""
