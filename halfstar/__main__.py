"""CLI entry point. This file can also be passed directly to `spark-submit`."""

from halfstar.cli import main

if __name__ == "__main__":
    main()
