from playrank.cli import main

main()
