"""Column-level building blocks. Every helper returns a ``Column`` evaluated in the JVM."""
