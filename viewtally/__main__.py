from viewtally.cli import main

main()
