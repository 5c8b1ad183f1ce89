from ledgermart.cli import main

raise SystemExit(main())
