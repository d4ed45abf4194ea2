from pitlake.cli import main

main()
