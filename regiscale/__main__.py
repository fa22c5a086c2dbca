"""CLI entry point for ``python -m regiscale``."""

from regiscale.cli import main

if __name__ == "__main__":
    main()
