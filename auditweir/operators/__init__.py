"""DataFrame-to-DataFrame transforms: event mapping, the allowlist, reports and detections."""
