"""Reports, the scheduled batch job and runnable jobs over a source folder."""
