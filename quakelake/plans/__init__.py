"""Layer builds and runnable jobs over a folder of catalog inputs."""
